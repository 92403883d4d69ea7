"""Validation of the shot table: counts per check and a quarantine table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import SHOT_RESULTS, SHOT_TYPES, present
from touchline.sources.tables import read_tables

# The checks, in report order; `repeated` counts rows beyond the first copy.
CHECKS = [
    "result_null", "result_off_list", "type_null", "type_off_list", "position_missing",
    "position_out_of_range", "unknown_game", "unknown_shooter", "repeated",
]


def _row_checks(shots: DataFrame, players: DataFrame, games: DataFrame) -> DataFrame:
    """Shots with one boolean column per row-level check."""
    known_games = games.select("gameID", F.lit(True).alias("_g"))
    known_players = players.select(F.col("playerID").alias("shooterID"), F.lit(True).alias("_p"))
    x, y = F.col("positionX"), F.col("positionY")

    def in_unit(c: Column) -> Column:
        return (c >= 0) & (c <= 1)

    result, kind = F.col("shotResult"), F.col("shotType")
    flags: dict[str, Column] = {
        "result_null": result.isNull(),
        "result_off_list": result.isNotNull() & ~result.isin(*SHOT_RESULTS),
        "type_null": kind.isNull(),
        "type_off_list": kind.isNotNull() & ~kind.isin(*SHOT_TYPES),
        "position_missing": ~(present(x) & present(y)),
        "position_out_of_range": present(x) & present(y) & ~(in_unit(x) & in_unit(y)),
        "unknown_game": F.col("_g").isNull(),
        "unknown_shooter": F.col("_p").isNull(),
    }
    joined = shots.join(known_games, "gameID", "left").join(known_players, "shooterID", "left")
    return joined.select(*shots.columns, *[v.alias(k) for k, v in flags.items()])


def shot_quality_report(shots: DataFrame, players: DataFrame, games: DataFrame) -> DataFrame:
    """One row per check with the number of shot rows failing it.

    Identical rows are combined first (map-side), so the joins and checks
    see each distinct row once, weighted by its number of copies.
    """
    cols = shots.columns
    grouped = shots.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    checked = _row_checks(grouped, players, games)
    sums = [F.sum(F.when(F.col(c), F.col("_copies")).otherwise(0)).alias(c) for c in CHECKS[:-1]]
    totals = checked.agg(*sums, F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    wide = totals.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in CHECKS[:-1]],
        (F.coalesce(F.col("_rows"), F.lit(0)) - F.col("_distinct")).cast("long").alias("repeated"),
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("bad_rows")) for c in CHECKS])
    return wide.select(F.explode(pairs).alias("p")).select("p.check", "p.bad_rows")


def shot_quarantine(shots: DataFrame, players: DataFrame, games: DataFrame) -> DataFrame:
    """Shot rows failing any row-level check, with the names of the failed checks."""
    checked = _row_checks(shots, players, games)
    failed = F.filter(F.array(*[F.when(F.col(c), F.lit(c)) for c in CHECKS[:-1]]), lambda v: v.isNotNull())
    return checked.select(*shots.columns, failed.alias("failed_checks")).where(F.size("failed_checks") > 0)


def shot_quality_job(spark: SparkSession, tables_dir: str, quarantine_path: str) -> DataFrame:
    """Store the quarantined rows and return the per-check counts."""
    shots, players, games = read_tables(spark, tables_dir, "fd_shots", "fd_players", "fd_games")
    shot_quarantine(shots, players, games).write.mode("overwrite").parquet(quarantine_path)
    return shot_quality_report(shots, players, games)


def run_shot_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shot_quality_report(*read_tables(spark, tables_dir, "fd_shots", "fd_players", "fd_games"))


# --- the same result stated in SQL over the source tables, used as a test oracle ----------

SHOT_QUALITY_REPORT_SQL = """
WITH s AS (
  SELECT s.*, g.gameID IS NULL AS ug, p.playerID IS NULL AS up
  FROM fd_shots s
  LEFT JOIN fd_games g ON g.gameID = s.gameID
  LEFT JOIN fd_players p ON p.playerID = s.shooterID
), c AS (
  SELECT
    count(*) FILTER (WHERE shotResult IS NULL) AS result_null,
    count(*) FILTER (WHERE shotResult IS NOT NULL AND shotResult NOT IN
      ('Goal', 'OwnGoal', 'MissedShots', 'BlockedShot', 'SavedShot', 'ShotOnPost')) AS result_off_list,
    count(*) FILTER (WHERE shotType IS NULL) AS type_null,
    count(*) FILTER (WHERE shotType IS NOT NULL AND shotType NOT IN
      ('RightFoot', 'LeftFoot', 'Head', 'OtherBodyPart')) AS type_off_list,
    count(*) FILTER (WHERE positionX IS NULL OR positionY IS NULL OR isnan(positionX) OR isnan(positionY))
      AS position_missing,
    count(*) FILTER (WHERE positionX IS NOT NULL AND positionY IS NOT NULL AND NOT isnan(positionX)
      AND NOT isnan(positionY) AND NOT (positionX BETWEEN 0 AND 1 AND positionY BETWEEN 0 AND 1))
      AS position_out_of_range,
    count(*) FILTER (WHERE ug) AS unknown_game,
    count(*) FILTER (WHERE up) AS unknown_shooter,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fd_shots)) AS repeated
  FROM s
)
SELECT "check", CAST(bad_rows AS BIGINT) AS bad_rows FROM c
UNPIVOT (bad_rows FOR "check" IN (result_null, result_off_list, type_null, type_off_list, position_missing,
                                 position_out_of_range, unknown_game, unknown_shooter, repeated))
"""
