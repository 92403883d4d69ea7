"""Players with the most alike playing records, for scouting replacements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.neighbours import nearest_neighbours
from touchline.plans.valuation import run_features, scoring_rows

#: What two records are compared by, each in units of its own deviation.
RECORD = ["g/g", "a/g", "m/g", "y/g", "r/g", "height_in_cm"]


def similar_players(features: DataFrame, k: int = 10) -> DataFrame:
    """For every scorable player, the `k` players of the same position with the nearest records.

    Distances are Euclidean over the record's values, each divided by its
    standard deviation over all these players; a value that never differs is
    left out. The search is exact.
    """
    players = scoring_rows(features)
    spread = players.agg(*[F.stddev_samp(f"`{c}`").alias(c) for c in RECORD]).first()
    scaled = [F.col(f"`{c}`") / F.lit(spread[c]) for c in RECORD if spread[c]] or [F.lit(0.0)]
    points = players.select(F.col("player_id").alias("id"), F.col("position").alias("group"), F.array(*scaled).alias("point"))
    return nearest_neighbours(points, k).select(
        F.col("id").alias("player_id"), "rank", F.col("other").alias("similar_id"), "distance"
    )


def run_similar_players(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return similar_players(run_features(spark, tables_dir), k)
