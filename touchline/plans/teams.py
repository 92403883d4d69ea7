"""Team reports: league tables with chances, saves, and deserved points.

The shot table does not say which team a shot was for. `fd_lineups` gives
the side each shooter was on, so a shot belongs to the one of its match's
two teams that the lineups name for its shooter; shots without such a team,
or with both, belong to none and are left out of these reports. Shots are
summed per match and side before they meet anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import present, ratio
from touchline.sources.tables import read_tables


def match_sides(games: DataFrame) -> DataFrame:
    """Each match twice: from the home team's side and from the away team's."""
    shared = [F.col("gameID"), F.col("leagueID"), F.col("season")]
    home = [F.lit(True).alias("home"), F.col("homeTeamID").alias("teamID"), F.col("awayTeamID").alias("opponentID"),
            F.col("homeGoals").alias("scored"), F.col("awayGoals").alias("conceded")]
    away = [F.lit(False).alias("home"), F.col("awayTeamID").alias("teamID"), F.col("homeTeamID").alias("opponentID"),
            F.col("awayGoals").alias("scored"), F.col("homeGoals").alias("conceded")]
    return games.select(*shared, F.inline(F.array(F.struct(*home), F.struct(*away))))


def shooter_teams(lineups: DataFrame, games: DataFrame) -> DataFrame:
    """(gameID, shooterID, teamID) where the lineups name exactly one of the match's teams."""
    teams = games.select("gameID", "homeTeamID", "awayTeamID").distinct()
    listed = lineups.join(teams, "gameID").where(F.col("teamID").isin(F.col("homeTeamID"), F.col("awayTeamID")))
    named = listed.groupBy("gameID", F.col("playerID").alias("shooterID")).agg(
        F.min("teamID").alias("teamID"), F.max("teamID").alias("_other")
    )
    return named.where(F.col("teamID") == F.col("_other")).drop("_other")


def team_shots(shots: DataFrame, lineups: DataFrame, games: DataFrame) -> DataFrame:
    """The shots that belong to a team, with its `teamID`; repeated shot rows stay."""
    return shots.join(shooter_teams(lineups, games), ["gameID", "shooterID"])


def _not_own_goal() -> Column:
    return ~F.col("shotResult").eqNullSafe(F.lit("OwnGoal"))


def _points(scored: Column, conceded: Column) -> Column:
    return F.when(scored > conceded, 3).when(scored == conceded, 1).otherwise(0)


def team_season_report(games: DataFrame, shots: DataFrame, lineups: DataFrame) -> DataFrame:
    """Per league, season and team: results, points, goals, shots and expected goals.

    Own goals are not shots of the team they are listed for.
    """
    chances = team_shots(shots.where(_not_own_goal()), lineups, games).groupBy("gameID", "teamID").agg(
        F.count(F.lit(1)).alias("shots"), F.sum("xGoal").alias("xg")
    )
    own = chances.toDF("gameID", "teamID", "_shots_for", "_xg_for")
    other = chances.toDF("gameID", "opponentID", "_shots_against", "_xg_against")
    sides = match_sides(games).join(own, ["gameID", "teamID"], "left").join(other, ["gameID", "opponentID"], "left")
    scored, conceded = F.col("scored"), F.col("conceded")
    total = lambda c: F.coalesce(F.sum(f"_{c}"), F.lit(0)).alias(c)
    return sides.groupBy("leagueID", "season", "teamID").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(scored > conceded).alias("wins"),
        F.count_if(scored == conceded).alias("draws"),
        F.count_if(scored < conceded).alias("losses"),
        F.sum(_points(scored, conceded)).alias("points"),
        F.sum(scored).alias("goals_for"),
        F.sum(conceded).alias("goals_against"),
        total("shots_for"), total("shots_against"), total("xg_for"), total("xg_against"),
    )


def goalkeeper_saves(games: DataFrame, shots: DataFrame, lineups: DataFrame) -> DataFrame:
    """Per match and defending side: shots on target faced, saves and their share."""
    saved = F.col("shotResult") == "SavedShot"
    faced = team_shots(shots.where(F.col("shotResult").isin("Goal", "SavedShot")), lineups, games)
    faced = faced.groupBy("gameID", F.col("teamID").alias("opponentID")).agg(
        F.count(F.lit(1)).alias("on_target"), F.count_if(saved).alias("saves")
    )
    sides = match_sides(games).join(faced, ["gameID", "opponentID"], "left")
    count = lambda c: F.coalesce(c, F.lit(0))
    return sides.select(
        "gameID", "home", "teamID", count("on_target").alias("on_target"), count("saves").alias("saves"),
        ratio(F.col("saves"), F.col("on_target")).alias("save_rate"),
    )


def goal_distribution(chances: Column) -> Column:
    """From the chances of independent shots, the chance of every number of goals from 0."""
    at = lambda goals, k: F.coalesce(F.get(goals, k), F.lit(0.0))

    def with_shot(goals: Column, chance: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(goals)), lambda k: at(goals, k) * (1 - chance) + at(goals, k - 1) * chance)

    return F.aggregate(chances, F.array(F.lit(1.0)), with_shot)


def _more_goals(own: Column, other: Column) -> Column:
    """The chance that the first of two goal distributions gives the higher number."""
    fewer = lambda k: F.aggregate(F.slice(other, F.lit(1), k), F.lit(0.0), lambda total, p: total + p)
    return F.aggregate(F.transform(own, lambda p, k: p * fewer(k)), F.lit(0.0), lambda total, p: total + p)


def expected_points(games: DataFrame, shots: DataFrame, lineups: DataFrame) -> DataFrame:
    """Per league, season and team: points won, and points deserved by the chances of both sides.

    Every shot is a goal with its xGoal as chance, independently of the
    others, which gives exact chances of a win and a draw. Own goals and
    shots without a chance from 0 to 1 do not count; matches without any
    counted shot are left out.
    """
    counted = shots.where(_not_own_goal() & present(F.col("xGoal")) & F.col("xGoal").between(0, 1))
    # Once together by match, the chances need no further shuffle to be grouped by team or joined with the match.
    chances = team_shots(counted, lineups, games).select("gameID", "teamID", "xGoal").repartition("gameID")
    goals = chances.groupBy("gameID", "teamID").agg(goal_distribution(F.collect_list("xGoal")).alias("goals"))
    by_team = goals.groupBy("gameID").agg(F.map_from_entries(F.collect_list(F.struct("teamID", "goals"))).alias("_by_team"))
    sides = match_sides(games).join(by_team, "gameID")
    sides = sides.withColumns({"_own": F.col("_by_team")[F.col("teamID")], "_other": F.col("_by_team")[F.col("opponentID")]})
    sides = sides.where(F.col("_own").isNotNull() | F.col("_other").isNotNull())
    none = F.array(F.lit(1.0))
    sides = sides.withColumns({"_own": F.coalesce("_own", none), "_other": F.coalesce("_other", none)})
    win, loss = _more_goals(F.col("_own"), F.col("_other")), _more_goals(F.col("_other"), F.col("_own"))
    return sides.groupBy("leagueID", "season", "teamID").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(_points(F.col("scored"), F.col("conceded"))).alias("points"),
        F.sum(2 * win + 1 - loss).alias("expected_points"),
    )


# --- jobs over a folder of source tables -------------------------------------------------


def run_team_season_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_season_report(*read_tables(spark, tables_dir, "fd_games", "fd_shots", "fd_lineups"))


def run_goalkeeper_saves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return goalkeeper_saves(*read_tables(spark, tables_dir, "fd_games", "fd_shots", "fd_lineups"))


def run_expected_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expected_points(*read_tables(spark, tables_dir, "fd_games", "fd_shots", "fd_lineups"))


# --- the same results stated in SQL over the source tables, used as test oracles ----------

_SIDES_SQL = """
sides AS (
  SELECT gameID, leagueID, season, true AS home, homeTeamID AS teamID, awayTeamID AS opponentID, homeGoals AS scored, awayGoals AS conceded FROM fd_games
  UNION ALL
  SELECT gameID, leagueID, season, false, awayTeamID, homeTeamID, awayGoals, homeGoals FROM fd_games
), shooters AS (
  SELECT l.gameID, l.playerID, min(l.teamID) AS teamID FROM fd_lineups l
  WHERE EXISTS (SELECT 1 FROM fd_games g WHERE g.gameID = l.gameID AND l.teamID IN (g.homeTeamID, g.awayTeamID))
  GROUP BY l.gameID, l.playerID HAVING count(DISTINCT l.teamID) = 1
), shots AS (
  SELECT s.*, p.teamID FROM fd_shots s JOIN shooters p ON p.gameID = s.gameID AND p.playerID = s.shooterID
)
"""

TEAM_SEASON_REPORT_SQL = f"""
WITH {_SIDES_SQL}, chances AS (
  SELECT gameID, teamID, count(*) AS shots, sum(xGoal) AS xg FROM shots WHERE shotResult IS DISTINCT FROM 'OwnGoal' GROUP BY gameID, teamID
)
SELECT s.leagueID, s.season, s.teamID, count(*) AS matches,
       count(*) FILTER (WHERE scored > conceded) AS wins, count(*) FILTER (WHERE scored = conceded) AS draws,
       count(*) FILTER (WHERE scored < conceded) AS losses,
       3 * count(*) FILTER (WHERE scored > conceded) + count(*) FILTER (WHERE scored = conceded) AS points,
       sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against,
       coalesce(sum(o.shots), 0)::BIGINT AS shots_for, coalesce(sum(a.shots), 0)::BIGINT AS shots_against,
       coalesce(sum(o.xg), 0)::DOUBLE AS xg_for, coalesce(sum(a.xg), 0)::DOUBLE AS xg_against
FROM sides s
LEFT JOIN chances o ON o.gameID = s.gameID AND o.teamID = s.teamID
LEFT JOIN chances a ON a.gameID = s.gameID AND a.teamID = s.opponentID
GROUP BY s.leagueID, s.season, s.teamID
"""

GOALKEEPER_SAVES_SQL = f"""
WITH {_SIDES_SQL}
SELECT s.gameID, s.home, s.teamID, count(f.shotResult) AS on_target,
       count(*) FILTER (WHERE f.shotResult = 'SavedShot') AS saves,
       count(*) FILTER (WHERE f.shotResult = 'SavedShot')::DOUBLE / nullif(count(f.shotResult), 0) AS save_rate
FROM sides s
LEFT JOIN shots f ON f.gameID = s.gameID AND f.teamID = s.opponentID AND f.shotResult IN ('Goal', 'SavedShot')
GROUP BY s.gameID, s.home, s.teamID
"""
