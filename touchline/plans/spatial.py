"""Where players shoot from: pitch coordinates, moments, ellipses, grids.

Positions are unit coordinates (x = 1 is the goal line attacked). For
display they scale to a 105 by 68 pitch. Every statistic is computed for
all shooters at once with built-in aggregates, which Spark combines
map-side, so a shooter holding a large share of the shots costs no more
than any other group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import NO_FILTER, is_goal, pitch_x, pitch_y, present
from touchline.operators.moments import (
    confidence_ellipses,
    correlation,
    ellipse_columns,
    moments,
    outline_points,
)
from touchline.plans.shots import SHOT_TABLE_COLUMNS, shot_search
from touchline.sources.tables import checkpointed, read_table, read_tables

ELLIPSE_COLUMNS = ["n", "centre_x", "centre_y", "rho", "radius_x", "radius_y", "scale_x", "scale_y"]


def pitch_coordinates(shots: DataFrame) -> DataFrame:
    """Every shot's position on the pitch; null and NaN stay as they are."""
    return shots.select(
        "gameID", "shooterID",
        pitch_x(F.col("positionX")).alias("x"), pitch_y(F.col("positionY")).alias("y"),
    )


def position_covariance(shots: DataFrame) -> DataFrame:
    """Per shooter: means and 2x2 sample covariance of the unit positions."""
    return moments(shots, ["shooterID"], F.col("positionX"), F.col("positionY"))


def position_correlation(shots: DataFrame) -> DataFrame:
    """Per shooter: Pearson correlation of x and y, null where undefined."""
    m = moments(shots, ["shooterID"], F.col("positionX"), F.col("positionY"))
    return m.select("shooterID", "n", correlation(F.col("var_x"), F.col("var_y"), F.col("cov_xy")).alias("rho"))


def confidence_ellipse(shots: DataFrame, n_std: float = 3.0) -> DataFrame:
    """Per shooter: the n_std-sigma ellipse of the shots on the pitch."""
    x = pitch_x(F.col("positionX"))
    y = pitch_y(F.col("positionY"))
    return confidence_ellipses(shots, ["shooterID"], x, y, n_std)


def ellipse_outline(shots: DataFrame, k: int = 100, n_std: float = 3.0) -> DataFrame:
    """k outline points of every shooter's ellipse, for drawing."""
    return outline_points(confidence_ellipse(shots, n_std), ["shooterID"], k)


def season_shot_ellipse(shots: DataFrame, games: DataFrame, n_std: float = 3.0) -> DataFrame:
    """Per shooter and season: the ellipse of the shots of that season.

    Shots of unknown games are dropped by the join to games.
    """
    seasoned = shots.select("gameID", "shooterID", "positionX", "positionY").join(
        games.select("gameID", "season"), "gameID"
    )
    x = pitch_x(F.col("positionX"))
    y = pitch_y(F.col("positionY"))
    return confidence_ellipses(seasoned, ["shooterID", "season"], x, y, n_std)


def shot_zone_grid(shots: DataFrame, nx: int = 12, ny: int = 8) -> DataFrame:
    """Per shooter: shots and goals in each cell of an nx by ny grid.

    Positions on or beyond an edge fall into the edge cell.
    """
    def zone(c, cells):
        return F.least(F.lit(cells - 1), F.greatest(F.lit(0), F.floor(c * F.lit(cells)))).cast("int")

    placed = shots.where(present(F.col("positionX")) & present(F.col("positionY"))).select(
        "shooterID",
        zone(F.col("positionX"), nx).alias("zone_x"),
        zone(F.col("positionY"), ny).alias("zone_y"),
        is_goal().alias("_goal"),
    )
    return placed.groupBy("shooterID", "zone_x", "zone_y").agg(
        F.count(F.lit(1)).alias("shots"), F.count_if("_goal").alias("goals")
    )


def shot_map(
    shots: DataFrame,
    players: DataFrame,
    games: DataFrame,
    shooter_id=1,
    result=None,
    shot_type=None,
    n_std: float = 3.0,
) -> DataFrame:
    """A shot search's points on the pitch with their confidence ellipse.

    Every point is returned, even when no ellipse exists (fewer than two
    points or no spread). The ellipse is aggregated per shooter, which after
    the search's id filter is a single row, and joined back to the points
    as a broadcast of that one-row table. The points are stored first, so
    the search runs once for both.
    """
    found = shot_search(shots, players, games, shooter_id, result, shot_type)
    points = checkpointed(found.select(
        *SHOT_TABLE_COLUMNS,
        "shooterID",
        pitch_x(F.col("positionX")).alias("x"),
        pitch_y(F.col("positionY")).alias("y"),
    ))
    ellipse = moments(points, ["shooterID"], F.col("x"), F.col("y")).select(
        "shooterID", *ellipse_columns(n_std)
    )
    # With a shooter id the ellipse table has one row; without one it has a
    # row per shooter, and Spark picks the join from its size.
    if shooter_id is not None:
        ellipse = F.broadcast(ellipse)
    return points.join(ellipse, "shooterID").select(
        *SHOT_TABLE_COLUMNS, "x", "y", *ELLIPSE_COLUMNS
    )


def shot_map_outline(map_rows: DataFrame, k: int = 100) -> DataFrame:
    """The k outline points of every ellipse of a shot map, told apart by `ellipse` (none without an ellipse)."""
    ellipses = map_rows.select(*ELLIPSE_COLUMNS).distinct()
    return outline_points(ellipses.withColumn("ellipse", F.xxhash64(*ELLIPSE_COLUMNS)), ["ellipse"], k)


@dataclass(frozen=True)
class ShotMap:
    """The three parts of a shot map: points with ellipse, outline, table."""

    points: DataFrame
    outline: DataFrame
    table: DataFrame


def shot_map_job(
    spark: SparkSession, tables_dir: str, shooter_id=1, result=NO_FILTER, shot_type=NO_FILTER,
    out_path: str | None = None, k: int = 100,
) -> ShotMap:
    """The shot map with its k-point outline and its table; stored when `out_path` is given."""
    shots, players, games = read_tables(spark, tables_dir, "fd_shots", "fd_players", "fd_games")
    points = shot_map(shots, players, games, shooter_id, result, shot_type)
    out = ShotMap(points, shot_map_outline(points, k), points.select(*SHOT_TABLE_COLUMNS))
    if out_path:
        out.points.write.mode("overwrite").parquet(f"{out_path}/points")
        out.outline.write.mode("overwrite").parquet(f"{out_path}/outline")
        out.table.write.mode("overwrite").parquet(f"{out_path}/table")
    return out


# --- jobs over a folder of source tables -------------------------------------------------


def run_pitch_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pitch_coordinates(read_table(spark, tables_dir, "fd_shots"))


def run_position_covariance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return position_covariance(read_table(spark, tables_dir, "fd_shots"))


def run_position_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return position_correlation(read_table(spark, tables_dir, "fd_shots"))


def run_confidence_ellipse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return confidence_ellipse(read_table(spark, tables_dir, "fd_shots"))


def run_ellipse_outline(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return ellipse_outline(read_table(spark, tables_dir, "fd_shots"), k)


def run_season_shot_ellipse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return season_shot_ellipse(*read_tables(spark, tables_dir, "fd_shots", "fd_games"))


def run_shot_zone_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shot_zone_grid(read_table(spark, tables_dir, "fd_shots"))


def run_shot_map(spark: SparkSession, tables_dir: str, shooter_id=1, result=NO_FILTER, shot_type=NO_FILTER):
    shots, players, games = read_tables(spark, tables_dir, "fd_shots", "fd_players", "fd_games")
    return shot_map(shots, players, games, shooter_id, result, shot_type)



# --- the same results stated in SQL over the source tables, used as test oracles ----------

PITCH_COORDINATES_SQL = """
SELECT gameID, shooterID, positionX * 1.05 AS x, positionY * 0.68 AS y FROM fd_shots
"""

POSITION_COVARIANCE_SQL = """
WITH v AS (
  SELECT shooterID,
         CASE WHEN positionX IS NOT NULL AND positionY IS NOT NULL
                   AND NOT isnan(positionX) AND NOT isnan(positionY) THEN positionX END AS x,
         CASE WHEN positionX IS NOT NULL AND positionY IS NOT NULL
                   AND NOT isnan(positionX) AND NOT isnan(positionY) THEN positionY END AS y
  FROM fd_shots
)
SELECT shooterID, count(x) AS n, avg(x) AS mean_x, avg(y) AS mean_y,
       var_samp(x) AS var_x, var_samp(y) AS var_y, covar_samp(x, y) AS cov_xy
FROM v GROUP BY shooterID
"""

POSITION_CORRELATION_SQL = """
WITH v AS (
  SELECT shooterID,
         CASE WHEN positionX IS NOT NULL AND positionY IS NOT NULL
                   AND NOT isnan(positionX) AND NOT isnan(positionY) THEN positionX END AS x,
         CASE WHEN positionX IS NOT NULL AND positionY IS NOT NULL
                   AND NOT isnan(positionX) AND NOT isnan(positionY) THEN positionY END AS y
  FROM fd_shots
), m AS (
  SELECT shooterID, count(x) AS n, var_samp(x) AS vx, var_samp(y) AS vy, covar_samp(x, y) AS c
  FROM v GROUP BY shooterID
)
SELECT shooterID, n, CASE WHEN vx > 0 AND vy > 0 THEN c / sqrt(vx * vy) END AS rho FROM m
"""

_ELLIPSE_SQL = """
WITH v AS (
  SELECT {keys},
         CASE WHEN positionX IS NOT NULL AND positionY IS NOT NULL
                   AND NOT isnan(positionX) AND NOT isnan(positionY) THEN positionX * 1.05 END AS x,
         CASE WHEN positionX IS NOT NULL AND positionY IS NOT NULL
                   AND NOT isnan(positionX) AND NOT isnan(positionY) THEN positionY * 0.68 END AS y
  FROM {source}
), m AS (
  SELECT {keys}, count(x) AS n, avg(x) AS mx, avg(y) AS my,
         var_samp(x) AS vx, var_samp(y) AS vy, covar_samp(x, y) AS c
  FROM v GROUP BY {keys}
), r AS (
  SELECT *, CASE WHEN vx > 0 AND vy > 0 THEN greatest(-1.0, least(1.0, c / sqrt(vx * vy))) END AS rho FROM m
)
SELECT {keys}, n, mx AS centre_x, my AS centre_y, rho,
       sqrt(1 + rho) AS radius_x, sqrt(1 - rho) AS radius_y,
       3 * sqrt(vx) AS scale_x, 3 * sqrt(vy) AS scale_y
FROM r
"""

CONFIDENCE_ELLIPSE_SQL = _ELLIPSE_SQL.format(keys="shooterID", source="fd_shots")

SEASON_SHOT_ELLIPSE_SQL = _ELLIPSE_SQL.format(
    keys="shooterID, season",
    source="(SELECT s.*, g.season FROM fd_shots s JOIN fd_games g ON g.gameID = s.gameID)",
)

ELLIPSE_OUTLINE_SQL = """
WITH e AS ({ellipse}), pts AS (
  SELECT e.*, i, 2 * pi() * i / 100 AS t FROM e, range(0, 100) AS r(i) WHERE rho IS NOT NULL
)
SELECT shooterID, CAST(i AS INTEGER) AS i,
       centre_x + scale_x * (radius_x * cos(t) - radius_y * sin(t)) / sqrt(2) AS x,
       centre_y + scale_y * (radius_x * cos(t) + radius_y * sin(t)) / sqrt(2) AS y
FROM pts
""".format(ellipse=CONFIDENCE_ELLIPSE_SQL)

SHOT_ZONE_GRID_SQL = """
SELECT shooterID,
       CAST(least(11, greatest(0, floor(positionX * 12))) AS INTEGER) AS zone_x,
       CAST(least(7, greatest(0, floor(positionY * 8))) AS INTEGER) AS zone_y,
       count(*) AS shots, count(*) FILTER (WHERE shotResult = 'Goal') AS goals
FROM fd_shots
WHERE positionX IS NOT NULL AND positionY IS NOT NULL AND NOT isnan(positionX) AND NOT isnan(positionY)
GROUP BY ALL
"""

SHOT_MAP_SQL = """
WITH pts AS (
  SELECT p.name, g.date, s.shotResult, s.shotType, s.positionX * 1.05 AS x, s.positionY * 0.68 AS y
  FROM fd_shots s
  JOIN fd_players p ON p.playerID = s.shooterID
  JOIN fd_games g ON g.gameID = s.gameID
  WHERE s.shooterID = 1
), v AS (
  SELECT CASE WHEN x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y) THEN x END AS vx_,
         CASE WHEN x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y) THEN y END AS vy_
  FROM pts
), m AS (
  SELECT count(vx_) AS n, avg(vx_) AS mx, avg(vy_) AS my, var_samp(vx_) AS vx, var_samp(vy_) AS vy,
         covar_samp(vx_, vy_) AS c
  FROM v
), r AS (
  SELECT *, CASE WHEN vx > 0 AND vy > 0 THEN greatest(-1.0, least(1.0, c / sqrt(vx * vy))) END AS rho FROM m
)
SELECT pts.name, pts.date, pts.shotResult, pts.shotType, pts.x, pts.y, r.n, r.mx AS centre_x, r.my AS centre_y,
       r.rho, sqrt(1 + r.rho) AS radius_x, sqrt(1 - r.rho) AS radius_y,
       3 * sqrt(r.vx) AS scale_x, 3 * sqrt(r.vy) AS scale_y
FROM pts, r
"""
