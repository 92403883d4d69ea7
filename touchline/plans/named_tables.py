"""SQL over source tables and derived tables, each addressed by its name.

Derived tables are views like the sources: naming one makes its plan part of
the query's, where Spark prunes the columns and rows that the query does not
use, and one that is not named costs nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import features, histories, teams
from touchline.sources.tables import register_views

DERIVED = {
    "player_features": features.run_player_features,
    "career_totals": features.run_career_totals,
    "distinct_seasons": features.run_distinct_seasons,
    "player_season_stats": features.run_player_season_stats,
    "team_season_report": teams.run_team_season_report,
    "value_trends": histories.run_value_trends,
}

GOALS_BY_POSITION = "SELECT position, count(*) AS players, avg(`g/g`) AS goals_per_game FROM player_features GROUP BY position"


def query_tables(spark: SparkSession, tables_dir: str, statement: str = GOALS_BY_POSITION) -> DataFrame:
    """The result of one SQL query over a folder of source tables and what is derived from them.

    Column names such as `g/g` are written in backticks. A name that neither
    is a table nor a column is an error before anything runs.
    """
    register_views(spark, tables_dir)
    for name, table in DERIVED.items():
        table(spark, tables_dir).createOrReplaceTempView(name)
    return spark.sql(statement)


GOALS_BY_POSITION_SQL = f"""
WITH player_features AS ({features.PLAYER_FEATURES_SQL})
SELECT position, count(*) AS players, avg("g/g") AS goals_per_game FROM player_features GROUP BY position
"""
