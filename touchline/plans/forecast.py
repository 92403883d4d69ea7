"""Match forecasts from the goals that teams scored and conceded.

Every team has an attack and a defence value. Goals follow independent
Poisson distributions whose means are exponentials of the scoring team's
attack minus the other team's defence, plus a level for home and one for
away goals. The values maximise the penalised likelihood of earlier
seasons' results, so a team with few matches stays near the average.

Matches enter the fit only as sums per pair of teams, made by one
aggregation. That table and the fit on it grow with the number of teams,
not with the number of matches.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.tables import read_table


class Strengths(NamedTuple):
    """Levels of home and away goals, and attack and defence by team."""

    home: float
    away: float
    teams: list[int]
    attack: np.ndarray
    defence: np.ndarray


def fit_strengths(games: DataFrame, penalty: float = 1.0) -> Strengths | None:
    """The values that maximise log-likelihood − penalty / 2 · Σ(attack² + defence²).

    Both levels are free. None when there are no home or no away goals, for
    which no finite maximum exists. Matches without both teams and results
    are left out.
    """
    columns = ["homeTeamID", "awayTeamID", "homeGoals", "awayGoals"]
    pairs = games.select(*columns).dropna().groupBy("homeTeamID", "awayTeamID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("homeGoals").alias("home"), F.sum("awayGoals").alias("away")
    )
    # A row per pair of teams that met.
    pairs = pairs.toPandas()
    if not len(pairs) or not pairs["home"].sum() or not pairs["away"].sum():
        return None
    teams, places = np.unique(np.append(pairs["homeTeamID"], pairs["awayTeamID"]), return_inverse=True)
    home, away = places.reshape(2, -1)
    n, size = pairs["n"].to_numpy(dtype=float), len(teams)
    goals = np.append(pairs["home"], pairs["away"]).astype(float)
    times = np.append(n, n)
    # Places of the three values behind each mean: level, attack and defence.
    level = np.repeat([2 * size, 2 * size + 1], len(pairs))
    attack, defence = np.append(home, away), size + np.append(away, home)
    held = np.append(np.full(2 * size, penalty), [0.0, 0.0])

    def objective(x: np.ndarray) -> float:
        eta = x[level] + x[attack] - x[defence]
        return goals @ eta - times @ np.exp(eta) - held @ (x * x) / 2

    x = np.zeros(2 * size + 2)
    x[-2:] = np.log(goals.reshape(2, -1).sum(axis=1) / n.sum())
    while True:
        mean = times * np.exp(x[level] + x[attack] - x[defence])
        slope, bend = -held * x, np.diag(held)
        for place, sign in ((level, 1), (attack, 1), (defence, -1)):
            np.add.at(slope, place, sign * (goals - mean))
            for other, also in ((level, 1), (attack, 1), (defence, -1)):
                np.add.at(bend, (place, other), sign * also * mean)
        step = np.linalg.solve(bend, slope)
        if np.abs(step).max() < 1e-10:
            return Strengths(float(x[-2]), float(x[-1]), teams.tolist(), x[:size], x[size : 2 * size])
        now = objective(x)
        while objective(x + step) < now - 1e-9 * abs(now):
            step = step / 2
        x = x + step


def outcome_chances(home_rate: Column, away_rate: Column) -> Column:
    """A struct of the chances `home_win`, `draw` and `away_win` of two independent Poisson numbers of goals."""
    zero = F.lit(0.0)
    greater = F.greatest(home_rate, away_rate)
    # Higher numbers of goals have no chance that a double could hold beside 1.
    most = F.ceil(greater + 12 * F.sqrt(greater) + 25).cast("int")
    begin = F.struct(
        F.exp(-home_rate).alias("home"), F.exp(-away_rate).alias("away"), zero.alias("home_below"), zero.alias("away_below"),
        zero.alias("home_win"), zero.alias("draw"), zero.alias("away_win"),
    )

    def step(state: Column, k: Column) -> Column:
        return F.struct(
            (state["home"] * home_rate / (k + 1)).alias("home"), (state["away"] * away_rate / (k + 1)).alias("away"),
            (state["home_below"] + state["home"]).alias("home_below"), (state["away_below"] + state["away"]).alias("away_below"),
            (state["home_win"] + state["home"] * state["away_below"]).alias("home_win"),
            (state["draw"] + state["home"] * state["away"]).alias("draw"),
            (state["away_win"] + state["away"] * state["home_below"]).alias("away_win"),
        )

    return F.aggregate(F.sequence(F.lit(0), most), begin, step, lambda state: F.struct(state["home_win"], state["draw"], state["away_win"]))


def with_rates(games: DataFrame, strengths: Strengths | None) -> DataFrame:
    """`games` with `home_rate` and `away_rate`, the mean goals of both sides; null without strengths.

    Teams without values are average ones.
    """
    if strengths is None:
        return games.withColumns({"home_rate": F.lit(None).cast("double"), "away_rate": F.lit(None).cast("double")})
    table = pd.DataFrame({"_team": strengths.teams, "_attack": strengths.attack, "_defence": strengths.defence})
    table = games.sparkSession.createDataFrame(table, "_team bigint, _attack double, _defence double")
    home, away = table.toDF("homeTeamID", "_home_attack", "_home_defence"), table.toDF("awayTeamID", "_away_attack", "_away_defence")
    value = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    return (
        games.join(home, "homeTeamID", "left").join(away, "awayTeamID", "left")
        .withColumns({
            "home_rate": F.exp(F.lit(strengths.home) + value("_home_attack") - value("_away_defence")),
            "away_rate": F.exp(F.lit(strengths.away) + value("_away_attack") - value("_home_defence")),
        })
        .select(*games.columns, "home_rate", "away_rate")
    )


def match_forecast(games: DataFrame, season: int = 2021) -> DataFrame:
    """Mean goals and the chances of each outcome for a season's matches, from earlier seasons alone."""
    rated = with_rates(games.where(F.col("season") == season), fit_strengths(games.where(F.col("season") < season)))
    chances = outcome_chances(F.col("home_rate"), F.col("away_rate"))
    return rated.select("gameID", "home_rate", "away_rate", chances.alias("_chances")).select("gameID", "home_rate", "away_rate", "_chances.*")


def _title_shares(draws: int, seed: int):
    """For the tables and open matches of one league, each team's share of titles over `draws` played-out seasons."""

    def play(key: tuple, teams: pd.DataFrame, matches: pd.DataFrame) -> pd.DataFrame:
        place = {team: k for k, team in enumerate(teams["teamID"])}
        chance = np.random.default_rng([seed, abs(int(key[0]))])
        points, difference, scored = (np.repeat(teams[c].to_numpy()[:, None], draws, axis=1) for c in ("points", "difference", "scored"))
        for match in matches.sort_values("gameID").itertuples():
            home, away = place[match.homeTeamID], place[match.awayTeamID]
            goals, against = chance.poisson(match.home_rate, draws), chance.poisson(match.away_rate, draws)
            for side, own, other in ((home, goals, against), (away, against, goals)):
                points[side] += 3 * (own > other) + (own == other)
                difference[side] += own - other
                scored[side] += own
        first = np.ones_like(points, dtype=bool)
        for order in (points, difference, scored):
            first &= order == np.where(first, order, np.iinfo(order.dtype).min).max(axis=0)
        shares = (first / first.sum(axis=0)).mean(axis=1)
        return pd.DataFrame({"leagueID": teams["leagueID"], "teamID": teams["teamID"], "title_chance": shares})

    return play


def title_odds(games: DataFrame, season: int = 2021, cutoff: str = "2022-01-01", draws: int = 40_000, seed: int = 42) -> DataFrame:
    """Per league and team: points so far, matches to play, expected final points and the chance of the title.

    Matches from `cutoff` on are open and end by `match_forecast`'s chances;
    their stored results are not used. Final points are exact. Title chances
    come from playing the open matches `draws` times in every league (a
    standard error of 0.0025 at most). Teams level in points, goal difference
    and goals share a title. Both are null without earlier seasons' goals.
    """
    strengths = fit_strengths(games.where(F.col("season") < season))
    is_open = F.coalesce(F.col("date") >= F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    matches = with_rates(games.where(F.col("season") == season), strengths).withColumn("open", is_open)
    chances = outcome_chances(F.col("home_rate"), F.col("away_rate"))
    matches = matches.withColumn("_chances", F.when(F.col("open"), chances))

    def side(own: str, other: str) -> Column:
        goals, against = F.col(f"{own}Goals").cast("bigint"), F.col(f"{other}Goals").cast("bigint")
        played = lambda value: F.when(F.col("open"), F.lit(0)).otherwise(value).cast("bigint")
        return F.struct(
            F.col(f"{own}TeamID").alias("teamID"),
            played(F.when(goals > against, 3).when(goals == against, 1).otherwise(0)).alias("points"),
            played(goals - against).alias("difference"),
            played(goals).alias("scored"),
            (3 * F.col(f"_chances.{own}_win") + F.col("_chances.draw")).alias("to_come"),
        )

    sides = matches.select("leagueID", "open", F.inline(F.array(side("home", "away"), side("away", "home"))))
    table = sides.groupBy("leagueID", "teamID").agg(
        *[F.sum(c).alias(c) for c in ("points", "difference", "scored")],
        F.count_if("open").alias("open_matches"), F.coalesce(F.sum("to_come"), F.lit(0.0)).alias("to_come"),
    )
    figures = table.select("leagueID", "teamID", "points", "open_matches", (F.col("points") + F.col("to_come")).alias("final_points"))
    if strengths is None:
        return figures.withColumns({"final_points": F.lit(None).cast("double"), "title_chance": F.lit(None).cast("double")})
    to_play = matches.where("open").select(F.col("leagueID").alias("league"), "gameID", "homeTeamID", "awayTeamID", "home_rate", "away_rate")
    # A league's teams and the matches of one season are few.
    shares = table.groupBy("leagueID").cogroup(to_play.groupBy("league")).applyInPandas(
        _title_shares(draws, seed), "leagueID int, teamID bigint, title_chance double"
    )
    return figures.join(shares, ["leagueID", "teamID"])


# --- jobs over a folder of source tables -------------------------------------------------


def run_match_forecast(spark: SparkSession, tables_dir: str, season: int = 2021) -> DataFrame:
    return match_forecast(read_table(spark, tables_dir, "fd_games"), season)


def run_title_odds(spark: SparkSession, tables_dir: str, season: int = 2021, cutoff: str = "2022-01-01") -> DataFrame:
    return title_odds(read_table(spark, tables_dir, "fd_games"), season, cutoff)
