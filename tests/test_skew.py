"""Results stay whole when one shooter holds a third of all shots.

The shot table is the sf0.01 one with extra made-up copies of one shooter's
shots, so that shooter holds about a third of the rows. Broadcast joins are
switched off and adaptive execution is told to split small partitions as
skewed, so the shuffled, split join paths run; results must still equal the
SQL statements.
"""

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, sql_rows
from touchline.plans import directory as D
from touchline.sources.tables import read_table

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
}


@pytest.fixture()
def skewed(spark, sf, duck):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    shots = read_table(spark, sf, "fd_shots")
    hot = shots.where("shooterID = 1")
    n, k = shots.count(), hot.count()
    copies = max(1, (n // 2) // max(k, 1))
    many = shots.unionByName(hot.crossJoin(spark.range(copies).select(F.lit(1).alias("_c"))).drop("_c"))
    duck.execute("CREATE OR REPLACE TEMP TABLE skewed_shots AS SELECT * FROM fd_shots")
    duck.execute(
        f"INSERT INTO skewed_shots SELECT s.* FROM fd_shots s, range({copies}) r WHERE s.shooterID = 1"
    )
    yield many
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _on_skewed(sql: str) -> str:
    return sql.replace("fd_shots", "skewed_shots")


def test_hot_shooter_holds_a_third(spark, skewed):
    total = skewed.count()
    assert skewed.where("shooterID = 1").count() >= total / 3


def test_directory_whole_without_broadcasts(spark, sf, duck, skewed):
    assert_same_rows(D.run_player_directory(spark, sf), sql_rows(duck, D.PLAYER_DIRECTORY_SQL))
