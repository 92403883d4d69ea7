"""How chances are created and finished: situations, chance quality, form, assists.

These reports extend the shot search to questions a scouting team asks of
the same event data: which situations players convert, whether the
expected-goals figures match outcomes, how a player's finishing develops
over recent matches and who creates chances for whom.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import PITCH_LENGTH, PITCH_WIDTH, SHOT_RESULTS, is_goal, pitch_x, pitch_y, present, ratio
from touchline.operators.ordinals import with_ordinal
from touchline.operators.regression import fit_logistic, log_loss
from touchline.sources.tables import read_table, read_tables


def situation_conversion(shots: DataFrame) -> DataFrame:
    """Per situation and last action: shots, goals, conversion and expected goals."""
    per = shots.groupBy("situation", "lastAction").agg(
        F.count(F.lit(1)).alias("shots"),
        F.count_if(is_goal()).alias("goals"),
        F.sum("xGoal").alias("expected_goals"),
    )
    return per.select(
        "situation", "lastAction", "shots", "goals",
        F.try_divide(F.col("goals").cast("double"), F.col("shots")).alias("conversion"),
        "expected_goals",
    )


def xg_calibration(shots: DataFrame, buckets: int = 10) -> DataFrame:
    """Per chance-quality bucket: shots, goals, mean xGoal and the goal rate.

    xGoal in [0, 1] falls into `buckets` equal bins (1.0 into the last);
    values outside that range or NaN are left out.
    """
    x = F.col("xGoal")
    ok = x.isNotNull() & ~F.isnan(x) & (x >= 0) & (x <= 1)
    binned = shots.where(ok).select(
        F.least(F.lit(buckets - 1), F.floor(x * F.lit(buckets))).cast("int").alias("bucket"), x, is_goal().alias("_g")
    )
    per = binned.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("shots"), F.count_if("_g").alias("goals"), F.avg("xGoal").alias("mean_xgoal")
    )
    return per.select(
        "bucket", "shots", "goals", "mean_xgoal",
        F.try_divide(F.col("goals").cast("double"), F.col("shots")).alias("goal_rate"),
    )


def player_form(shots: DataFrame, games: DataFrame, last: int = 5) -> DataFrame:
    """Per shooter and match: goals and shots in the match and over the last matches.

    Shots are first reduced to one row per shooter and match. These rows are
    numbered by shooter, kick-off and game id, and each one counts towards
    its own number and the next `last - 1`, so a shooter of any number of
    matches is spread over many tasks. Shots of unknown games or games
    without a kick-off are left out.
    """
    per_match = shots.groupBy("shooterID", "gameID").agg(
        F.count(F.lit(1)).alias("shots"), F.count_if(is_goal()).alias("goals")
    )
    dated = per_match.join(games.where(F.col("date").isNotNull()).select("gameID", "date"), "gameID")
    numbered = with_ordinal(dated, "number", [F.col("shooterID"), F.col("date"), F.col("gameID")])
    towards = numbered.select("*", F.explode(F.sequence(F.lit(0), F.lit(last - 1))).alias("ahead"))
    own = lambda column: F.max(F.when(F.col("ahead") == 0, F.col(column))).alias(column)
    sums = towards.groupBy("shooterID", (F.col("number") + F.col("ahead")).alias("number")).agg(
        own("gameID"), own("date"), own("shots"), own("goals"),
        F.sum("shots").alias("shots_recent"), F.sum("goals").alias("goals_recent"),
    )
    # Numbers past a shooter's last match have no match of their own.
    return sums.where(F.col("gameID").isNotNull()).drop("number")


def assist_pairs(shots: DataFrame, players: DataFrame) -> DataFrame:
    """Per assister and shooter: shots and goals created, with both names.

    The shots are reduced to one row per pair before the names are joined,
    which keeps the join small whatever the shot count.
    """
    pairs = shots.where(F.col("assisterID").isNotNull()).groupBy("assisterID", "shooterID").agg(
        F.count(F.lit(1)).alias("shots"), F.count_if(is_goal()).alias("goals")
    )
    names = players.select("playerID", "name")
    assisters = names.select(F.col("playerID").alias("assisterID"), F.col("name").alias("assister_name"))
    shooters = names.select(F.col("playerID").alias("shooterID"), F.col("name").alias("shooter_name"))
    return pairs.join(assisters, "assisterID", "left").join(shooters, "shooterID", "left").select(
        "assisterID", "assister_name", "shooterID", "shooter_name", "shots", "goals"
    )


def goal_timing(shots: DataFrame, games: DataFrame, interval: int = 15) -> DataFrame:
    """Per league and interval of match minutes: shots, goals, expected goals.

    Intervals start at 0, 15, 30, ... (minute // interval * interval);
    stoppage time counts in the interval its minute falls into. Shots are
    reduced per game and interval before meeting the games.
    """
    start = (F.floor(F.col("minute") / F.lit(interval)) * F.lit(interval)).cast("int")
    per_game = shots.where(F.col("minute").isNotNull()).groupBy("gameID", start.alias("from_minute")).agg(
        F.count(F.lit(1)).alias("shots"), F.count_if(is_goal()).alias("goals"), F.sum("xGoal").alias("xg")
    )
    joined = per_game.join(games.select("gameID", "leagueID"), "gameID")
    return joined.groupBy("leagueID", "from_minute").agg(
        F.sum("shots").alias("shots"), F.sum("goals").alias("goals"), F.sum("xg").alias("expected_goals")
    )


def assist_dependence(shots: DataFrame) -> DataFrame:
    """Per shooter: how many shots and goals were assisted, and by whom most.

    `top_assister` created the most of the shooter's goals (then the most
    shots, then the lowest id); null when no shot was assisted. Everything
    follows from the counts per shooter and assister, the shots without an
    assister being a pair of their own, so the shots are read once.
    """
    pairs = shots.groupBy("shooterID", "assisterID").agg(
        F.count(F.lit(1)).alias("shots"), F.count_if(is_goal()).alias("goals")
    )
    assisted = F.col("assisterID").isNotNull()
    of_assisted = lambda column: F.coalesce(F.sum(F.when(assisted, F.col(column))), F.lit(0))
    rank = F.struct("goals", "shots", (-F.col("assisterID")).alias("_id"))
    per = pairs.groupBy("shooterID").agg(
        F.sum("shots").alias("shots"),
        of_assisted("shots").alias("assisted_shots"),
        F.sum("goals").alias("goals"),
        of_assisted("goals").alias("assisted_goals"),
        F.max_by(F.struct("assisterID", "goals"), F.when(assisted, rank)).alias("_top"),
    )
    return per.select(
        "shooterID", "shots", "assisted_shots", "goals", "assisted_goals",
        F.try_divide(F.col("assisted_goals").cast("double"), F.col("goals")).alias("assisted_goal_share"),
        F.col("_top.assisterID").alias("top_assister"), F.col("_top.goals").alias("top_assister_goals"),
    )


def season_shot_conversion(shots: DataFrame, games: DataFrame) -> DataFrame:
    """Per shooter and season: shots, goals, conversion and goals minus expected goals.

    Shots take the season of their game; shots of unknown games are left
    out. Shots are first reduced per shooter and game, so the join to the
    games moves one row per shooter and match.
    """
    per_game = shots.groupBy("shooterID", "gameID").agg(
        F.count(F.lit(1)).alias("shots"), F.count_if(is_goal()).alias("goals"), F.sum("xGoal").alias("xg")
    )
    seasoned = per_game.join(games.select("gameID", "season"), "gameID")
    per = seasoned.groupBy("shooterID", "season").agg(
        F.sum("shots").alias("shots"), F.sum("goals").alias("goals"), F.sum("xg").alias("expected_goals")
    )
    return per.select(
        "shooterID", "season", "shots", "goals",
        F.try_divide(F.col("goals").cast("double"), F.col("shots")).alias("conversion"),
        "expected_goals", (F.col("goals") - F.col("expected_goals")).alias("goals_minus_expected"),
    )


def shooter_consistency(shots: DataFrame) -> DataFrame:
    """Per shooter: how steady their scoring and chance quality are.

    Over the matches in which they shot: matches, mean and sample standard
    deviation of goals per match; over their shots: mean and sample
    standard deviation of xGoal. Both parts are per-shooter aggregates that
    combine map-side and meet by shooter id.
    """
    per_match = shots.groupBy("shooterID", "gameID").agg(F.count_if(is_goal()).alias("goals"))
    matches = per_match.groupBy("shooterID").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("goals").alias("goals_per_match"),
        F.stddev_samp("goals").alias("goals_per_match_sd"),
    )
    quality = shots.groupBy("shooterID").agg(
        F.avg("xGoal").alias("xgoal_per_shot"), F.stddev_samp("xGoal").alias("xgoal_per_shot_sd")
    )
    return matches.join(quality, "shooterID")


# Goal mouth width in metres, and the distance bands (metres) of the geometry report.
GOAL_WIDTH = 7.32
DISTANCE_BANDS = [0.0, 6.0, 12.0, 18.0, 25.0, 35.0]


def shot_geometry(shots: DataFrame) -> DataFrame:
    """Per shooter and distance band: shots, goals, mean distance and angle.

    Positions are placed on a 105 by 68 metre pitch; the distance is to the
    centre of the goal attacked (x = 105, y = 34) and the angle is the one
    the goal mouth subtends from the shot, in degrees. A band is named by
    its lower edge in metres; the last band is open. Shots without a valid
    position are left out; one placed beyond the goal line counts as on it.
    """
    x = F.col("positionX")
    y = F.col("positionY")
    ok = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    dx = F.greatest(F.lit(105.0) - x * F.lit(105.0), F.lit(0.0))
    dy = y * F.lit(68.0) - F.lit(34.0)
    distance = F.sqrt(dx * dx + dy * dy)
    half = GOAL_WIDTH / 2
    angle = F.degrees(F.atan2(F.lit(GOAL_WIDTH) * dx, dx * dx + dy * dy - F.lit(half * half)))
    band = F.lit(DISTANCE_BANDS[0])
    for edge in DISTANCE_BANDS[1:]:
        band = F.when(distance >= F.lit(edge), F.lit(edge)).otherwise(band)
    placed = shots.where(ok).select(
        "shooterID", band.alias("band_from_m"), distance.alias("_d"), angle.alias("_a"), is_goal().alias("_g")
    )
    return placed.groupBy("shooterID", "band_from_m").agg(
        F.count(F.lit(1)).alias("shots"), F.count_if("_g").alias("goals"),
        F.avg("_d").alias("mean_distance_m"), F.avg("_a").alias("mean_angle_deg"),
    )


class GoalChances(NamedTuple):
    """Shots with the chance that the model gives them, and the log loss of it and of the supplied xGoal."""

    shots: DataFrame
    losses: DataFrame


def goal_probability(shots: DataFrame) -> GoalChances:
    """Fit the chance of a goal from distance, offset from the middle and header, and score the same shots.

    Shots count with a position and a listed result, penalties and own goals
    aside. The chances of all shots add up to the number of goals.
    """
    listed = [r for r in SHOT_RESULTS if r != "OwnGoal"]
    used = shots.where(
        present(F.col("positionX")) & present(F.col("positionY")) & ~F.col("situation").eqNullSafe("Penalty") & F.col("shotResult").isin(listed)
    )
    offset = F.abs(pitch_y(F.col("positionY")) - PITCH_WIDTH / 2)
    used = used.select(
        "gameID", "shooterID", "minute",
        F.hypot(pitch_x(F.col("positionX")) - PITCH_LENGTH, offset).alias("distance"),
        offset.alias("offset"),
        F.col("shotType").eqNullSafe("Head").cast("int").alias("header"),
        is_goal().alias("goal"),
        "xGoal",
    )
    if used.isEmpty():
        scored = used.withColumn("probability", F.lit(None).cast("double"))
    else:
        odds = fit_logistic(used, ["distance", "offset", "header"], "goal").prediction()
        scored = used.withColumn("probability", 1 / (1 + F.exp(-odds)))
    rated = scored.where(present(F.col("xGoal")))
    losses = rated.agg(*[log_loss(F.col(c), F.col("goal")).alias(f"{c}_log_loss") for c in ("probability", "xGoal")])
    return GoalChances(scored, losses)


def penalty_record(shots: DataFrame, games: DataFrame) -> DataFrame:
    """Per shooter: penalties, goals from them and conversion, beside that of the leagues they were taken in.

    The league average weighs each league's conversion by the shooter's
    penalties there; penalties of unknown games count for the shooter alone.
    """
    counts = [F.sum("penalties").alias("penalties"), F.sum("scored").alias("scored")]
    taken = shots.where(F.col("situation") == "Penalty").groupBy("shooterID", "gameID").agg(
        F.count(F.lit(1)).alias("penalties"), F.count_if(is_goal()).alias("scored")
    )
    own = taken.join(games.select("gameID", "leagueID"), "gameID", "left").groupBy("shooterID", "leagueID").agg(*counts)
    leagues = own.groupBy("leagueID").agg(*counts).select("leagueID", ratio(F.col("scored"), F.col("penalties")).alias("_usual"))
    placed = own.join(leagues, "leagueID", "left")
    known = F.sum(F.when(F.col("_usual").isNotNull(), F.col("penalties")))
    average = ratio(F.sum(F.col("penalties") * F.col("_usual")), known)
    return placed.groupBy("shooterID").agg(*counts, average.alias("league_average")).select(
        "shooterID", "penalties", "scored", ratio(F.col("scored"), F.col("penalties")).alias("conversion"), "league_average"
    )


# --- jobs over a folder of source tables -------------------------------------------------


def run_situation_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return situation_conversion(read_table(spark, tables_dir, "fd_shots"))


def run_xg_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xg_calibration(read_table(spark, tables_dir, "fd_shots"))


def run_player_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_form(*read_tables(spark, tables_dir, "fd_shots", "fd_games"))


def run_assist_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assist_pairs(*read_tables(spark, tables_dir, "fd_shots", "fd_players"))


def run_goal_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return goal_timing(*read_tables(spark, tables_dir, "fd_shots", "fd_games"))


def run_shot_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shot_geometry(read_table(spark, tables_dir, "fd_shots"))


def run_assist_dependence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assist_dependence(read_table(spark, tables_dir, "fd_shots"))


def run_shooter_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shooter_consistency(read_table(spark, tables_dir, "fd_shots"))


def run_goal_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return goal_probability(read_table(spark, tables_dir, "fd_shots")).shots


def run_penalty_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return penalty_record(*read_tables(spark, tables_dir, "fd_shots", "fd_games"))


def run_season_shot_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return season_shot_conversion(*read_tables(spark, tables_dir, "fd_shots", "fd_games"))


SEASON_SHOT_CONVERSION_SQL = """
SELECT s.shooterID, g.season, count(*) AS shots, count(*) FILTER (WHERE s.shotResult = 'Goal') AS goals,
       (count(*) FILTER (WHERE s.shotResult = 'Goal'))::DOUBLE / count(*) AS conversion,
       sum(s.xGoal) AS expected_goals,
       (count(*) FILTER (WHERE s.shotResult = 'Goal')) - sum(s.xGoal) AS goals_minus_expected
FROM fd_shots s JOIN fd_games g ON g.gameID = s.gameID
GROUP BY s.shooterID, g.season
"""


SHOOTER_CONSISTENCY_SQL = """
WITH m AS (
  SELECT shooterID, gameID, count(*) FILTER (WHERE shotResult = 'Goal') AS goals
  FROM fd_shots GROUP BY shooterID, gameID
), a AS (
  SELECT shooterID, count(*) AS matches, avg(goals) AS goals_per_match, stddev_samp(goals) AS goals_per_match_sd
  FROM m GROUP BY shooterID
), q AS (
  SELECT shooterID, avg(xGoal) AS xgoal_per_shot, stddev_samp(xGoal) AS xgoal_per_shot_sd
  FROM fd_shots GROUP BY shooterID
)
SELECT a.*, q.xgoal_per_shot, q.xgoal_per_shot_sd FROM a JOIN q ON q.shooterID = a.shooterID
"""


ASSIST_DEPENDENCE_SQL = """
WITH pairs AS (
  SELECT shooterID, assisterID, count(*) AS shots, count(*) FILTER (WHERE shotResult = 'Goal') AS goals
  FROM fd_shots WHERE assisterID IS NOT NULL GROUP BY shooterID, assisterID
), best AS (
  SELECT shooterID, assisterID AS top_assister, goals AS top_assister_goals,
         row_number() OVER (PARTITION BY shooterID ORDER BY goals DESC, shots DESC, assisterID) AS rn
  FROM pairs
), per AS (
  SELECT shooterID, count(*) AS shots, count(assisterID) AS assisted_shots,
         count(*) FILTER (WHERE shotResult = 'Goal') AS goals,
         count(*) FILTER (WHERE shotResult = 'Goal' AND assisterID IS NOT NULL) AS assisted_goals
  FROM fd_shots GROUP BY shooterID
)
SELECT per.shooterID, per.shots, per.assisted_shots, per.goals, per.assisted_goals,
       CASE WHEN per.goals > 0 THEN per.assisted_goals::DOUBLE / per.goals END AS assisted_goal_share,
       best.top_assister, best.top_assister_goals
FROM per LEFT JOIN best ON best.shooterID = per.shooterID AND best.rn = 1
"""


SHOT_GEOMETRY_SQL = """
WITH p AS (
  SELECT shooterID, shotResult, greatest(105.0 - positionX * 105.0, 0.0) AS dx, positionY * 68.0 - 34.0 AS dy
  FROM fd_shots
  WHERE positionX IS NOT NULL AND positionY IS NOT NULL AND NOT isnan(positionX) AND NOT isnan(positionY)
), d AS (
  SELECT *, sqrt(dx * dx + dy * dy) AS dist,
         degrees(atan2(7.32 * dx, dx * dx + dy * dy - 3.66 * 3.66)) AS ang
  FROM p
)
SELECT shooterID,
       CASE WHEN dist >= 35 THEN 35.0 WHEN dist >= 25 THEN 25.0 WHEN dist >= 18 THEN 18.0
            WHEN dist >= 12 THEN 12.0 WHEN dist >= 6 THEN 6.0 ELSE 0.0 END AS band_from_m,
       count(*) AS shots, count(*) FILTER (WHERE shotResult = 'Goal') AS goals,
       avg(dist) AS mean_distance_m, avg(ang) AS mean_angle_deg
FROM d GROUP BY 1, 2
"""


GOAL_TIMING_SQL = """
WITH p AS (
  SELECT gameID, CAST(floor(minute / 15) * 15 AS INTEGER) AS from_minute, count(*) AS shots,
         count(*) FILTER (WHERE shotResult = 'Goal') AS goals, sum(xGoal) AS xg
  FROM fd_shots WHERE minute IS NOT NULL GROUP BY 1, 2
)
SELECT g.leagueID, p.from_minute, CAST(sum(p.shots) AS BIGINT) AS shots, CAST(sum(p.goals) AS BIGINT) AS goals,
       sum(p.xg) AS expected_goals
FROM p JOIN fd_games g ON g.gameID = p.gameID
GROUP BY g.leagueID, p.from_minute
"""


# --- the same results stated in SQL over the source tables, used as test oracles ----------

SITUATION_CONVERSION_SQL = """
SELECT situation, lastAction, count(*) AS shots, count(*) FILTER (WHERE shotResult = 'Goal') AS goals,
       (count(*) FILTER (WHERE shotResult = 'Goal'))::DOUBLE / count(*) AS conversion,
       sum(xGoal) AS expected_goals
FROM fd_shots GROUP BY situation, lastAction
"""

XG_CALIBRATION_SQL = """
SELECT CAST(least(9, floor(xGoal * 10)) AS INTEGER) AS bucket, count(*) AS shots,
       count(*) FILTER (WHERE shotResult = 'Goal') AS goals, avg(xGoal) AS mean_xgoal,
       (count(*) FILTER (WHERE shotResult = 'Goal'))::DOUBLE / count(*) AS goal_rate
FROM fd_shots
WHERE xGoal IS NOT NULL AND NOT isnan(xGoal) AND xGoal BETWEEN 0 AND 1
GROUP BY 1
"""

PLAYER_FORM_SQL = """
WITH m AS (
  SELECT s.shooterID, s.gameID, count(*) AS shots, count(*) FILTER (WHERE s.shotResult = 'Goal') AS goals
  FROM fd_shots s GROUP BY s.shooterID, s.gameID
)
SELECT m.shooterID, m.gameID, g.date, m.shots, m.goals,
       CAST(sum(m.shots) OVER w AS BIGINT) AS shots_recent,
       CAST(sum(m.goals) OVER w AS BIGINT) AS goals_recent
FROM m JOIN fd_games g ON g.gameID = m.gameID
WHERE g.date IS NOT NULL
WINDOW w AS (PARTITION BY m.shooterID ORDER BY g.date, m.gameID ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

ASSIST_PAIRS_SQL = """
WITH p AS (
  SELECT assisterID, shooterID, count(*) AS shots, count(*) FILTER (WHERE shotResult = 'Goal') AS goals
  FROM fd_shots WHERE assisterID IS NOT NULL GROUP BY assisterID, shooterID
)
SELECT p.assisterID, a.name AS assister_name, p.shooterID, s.name AS shooter_name, p.shots, p.goals
FROM p LEFT JOIN fd_players a ON a.playerID = p.assisterID LEFT JOIN fd_players s ON s.playerID = p.shooterID
"""

PENALTY_RECORD_SQL = """
WITH p AS (
  SELECT s.shooterID, g.leagueID, (s.shotResult IS NOT DISTINCT FROM 'Goal')::INTEGER AS scored
  FROM fd_shots s LEFT JOIN fd_games g ON g.gameID = s.gameID WHERE s.situation = 'Penalty'
), l AS (SELECT leagueID, avg(scored) AS usual FROM p WHERE leagueID IS NOT NULL GROUP BY leagueID)
SELECT p.shooterID, count(*) AS penalties, sum(p.scored)::BIGINT AS scored, avg(p.scored) AS conversion, avg(l.usual) AS league_average
FROM p LEFT JOIN l ON l.leagueID = p.leagueID GROUP BY p.shooterID
"""
