"""Team reports and match forecasts against SQL, plain Python and the laws of the model."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, sql_rows
from touchline.plans import forecast, teams
from touchline.sources.tables import read_table

CASES = [(teams.run_team_season_report, teams.TEAM_SEASON_REPORT_SQL), (teams.run_goalkeeper_saves, teams.GOALKEEPER_SAVES_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, duck, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, sf), sql_rows(duck, sql))
    assert_same_rows(job(spark, odd), sql_rows(duck_odd, sql))


def test_both_sides_of_a_league_agree(spark, sf):
    sums = teams.run_team_season_report(spark, sf).groupBy("leagueID", "season").sum().collect()
    assert all(r["sum(goals_for)"] == r["sum(goals_against)"] and r["sum(shots_for)"] == r["sum(shots_against)"] > 0 for r in sums)


def test_expected_points_by_playing_through_all_shots(spark, sf, duck):
    rows = sql_rows(duck, f"""
        WITH {teams._SIDES_SQL}
        SELECT s.leagueID, s.season, s.gameID, s.teamID, s.scored, s.conceded,
               (SELECT list(xGoal) FROM shots f WHERE f.gameID = s.gameID AND f.teamID = s.teamID AND xGoal BETWEEN 0 AND 1
                AND shotResult IS DISTINCT FROM 'OwnGoal') AS own,
               (SELECT list(xGoal) FROM shots f WHERE f.gameID = s.gameID AND f.teamID = s.opponentID AND xGoal BETWEEN 0 AND 1
                AND shotResult IS DISTINCT FROM 'OwnGoal') AS other
        FROM sides s""")

    def goals(chances):
        out = np.ones(1)
        for p in chances or []:
            out = np.convolve(out, [1 - p, p])
        return out

    want = defaultdict(lambda: np.zeros(3))
    for league, season, _, team, scored, conceded, own, other in rows:
        if own or other:
            table = np.outer(goals(own), goals(other))
            deserved = 3 * np.tril(table, -1).sum() + np.trace(table)
            want[league, season, team] += [1, 3 * (scored > conceded) + (scored == conceded), deserved]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in teams.run_expected_points(spark, sf).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(tuple(want[k])) for k in want)


def test_expected_points_of_repeated_and_incomplete_matches(spark):
    match = "gameID long, leagueID int, season int, homeTeamID long, awayTeamID long, homeGoals int, awayGoals int"
    games = spark.createDataFrame([
        (1, 1, 2020, 10, 11, 2, 1), (1, 1, 2020, 10, 11, 2, 1), (2, 1, 2020, 10, None, 0, 0), (3, 1, 2020, 10, 11, 0, 0), (None, 1, 2020, 10, 11, 5, 0),
    ], match)
    shots = spark.createDataFrame([
        (1, 100, "Goal", 0.5), (1, 100, "Goal", 0.5), (2, 100, None, 0.25), (3, 100, "OwnGoal", 0.5), (3, 100, "Goal", None), (None, 100, "Goal", 0.5), (1, None, "Goal", 0.5),
    ], "gameID long, shooterID long, shotResult string, xGoal double")
    lineups = spark.createDataFrame([(1, 100, 10), (1, 100, 10), (2, 100, 10), (3, 100, 10), (None, 100, 10)], "gameID long, playerID long, teamID long")
    found = teams.expected_points(games, shots, lineups)
    assert {tuple(r) for r in found.collect()} == {(1, 2020, 10, 3, 7, 2 * (3 * 0.75 + 0.25) + 3 * 0.25 + 0.75), (1, 2020, 11, 2, 0, 2 * 0.25), (1, 2020, None, 1, 1, 0.75)}


def test_expected_points_take_the_shots_once(spark, sf):
    read = teams.run_expected_points(spark, sf)._jdf.queryExecution().optimizedPlan().collectLeaves()
    assert sum("xGoal" in read.apply(k).toString() for k in range(read.size())) == 1


def test_strengths_maximise_the_penalised_likelihood(spark, sf, duck):
    fitted = forecast.fit_strengths(read_table(spark, sf, "fd_games").where("season < 2021"))
    place = {team: k for k, team in enumerate(fitted.teams)}
    slope = np.zeros((2, len(place)))
    levels = np.zeros(2)
    for home, away, scored, conceded in sql_rows(duck, "SELECT homeTeamID, awayTeamID, homeGoals, awayGoals FROM fd_games WHERE season < 2021"):
        for side, (own, other, goals) in enumerate([(place[home], place[away], scored), (place[away], place[home], conceded)]):
            rest = goals - np.exp((fitted.home, fitted.away)[side] + fitted.attack[own] - fitted.defence[other])
            slope[0, own] += rest
            slope[1, other] -= rest
            levels[side] += rest
    assert levels == pytest.approx([0, 0], abs=1e-6)
    assert slope == pytest.approx(np.stack([fitted.attack, fitted.defence]), abs=1e-6)


def test_forecast_ignores_later_goals_and_adds_up(spark, sf, duck):
    games = read_table(spark, sf, "fd_games")
    changed = games.withColumn("homeGoals", F.when(F.col("season") >= 2021, 9).otherwise(F.col("homeGoals")))
    rows = sorted(map(tuple, forecast.match_forecast(games).collect()))
    assert rows == sorted(map(tuple, forecast.match_forecast(changed).collect()))
    assert len(rows) == sql_rows(duck, "SELECT count(*) FROM fd_games WHERE season = 2021")[0][0]
    assert all(sum(r[3:]) == pytest.approx(1, abs=1e-12) for r in rows)
    draw = np.random.default_rng(1)
    _, home, away, *chances = rows[0]
    goals, against = draw.poisson(home, 400_000), draw.poisson(away, 400_000)
    assert chances == pytest.approx([(goals > against).mean(), (goals == against).mean(), (goals < against).mean()], abs=0.004)


def test_forecast_without_history(spark, sf):
    games = read_table(spark, sf, "fd_games")
    first = forecast.match_forecast(games, season=2014)
    assert first.count() > 0 and first.where("home_rate IS NOT NULL OR draw IS NOT NULL").count() == 0
    unknown = games.where("season < 2021").union(games.where("season = 2021").limit(1).withColumn("homeTeamID", F.lit(-5)).withColumn("awayTeamID", F.lit(-6)))
    row, fitted = forecast.match_forecast(unknown).first(), forecast.fit_strengths(games.where("season < 2021"))
    assert (row.home_rate, row.away_rate) == pytest.approx((np.exp(fitted.home), np.exp(fitted.away)))
    assert forecast.title_odds(games, season=2014).where("title_chance IS NULL AND final_points IS NULL").count() > 0


def test_title_odds(spark, sf, duck):
    games = read_table(spark, sf, "fd_games")
    odds = forecast.title_odds(games).collect()
    changed = games.withColumn("awayGoals", F.when(F.col("date") >= "2022-01-01", 9).otherwise(F.col("awayGoals")))
    assert sorted(map(tuple, odds)) == sorted(map(tuple, forecast.title_odds(changed).collect()))
    total = defaultdict(float)
    for r in odds:
        total[r.leagueID] += r.title_chance
        assert r.points <= r.final_points <= r.points + 3 * r.open_matches
    assert list(total.values()) == pytest.approx([1] * len(total))
    # Without open matches the table decides.
    over = forecast.title_odds(games, cutoff="2030-01-01")
    table = teams.run_team_season_report(spark, sf).where("season = 2021").withColumn("difference", F.col("goals_for") - F.col("goals_against"))
    best = table.groupBy("leagueID").agg(F.max(F.struct("points", "difference", "goals_for", "teamID")).alias("best")).collect()
    champions = {(r.leagueID, r.teamID): r.title_chance for r in over.where("title_chance > 0").collect()}
    assert all(champions[r.leagueID, r.best.teamID] > 0 for r in best)
