"""Laws of the jobs whose results are not fixed numbers, checked by brute force."""

import math
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from touchline.functions.names import normalise_name_text
from touchline.operators.regression import approx_quantiles
from touchline.plans import directory as D
from touchline.plans import valuation as V
from touchline.streaming.keyed_table import KeyedTable


def _rows(path):
    return pq.read_table(path).to_pylist()


def test_name_reconcile_matches_brute_force(spark, sf):
    fd = _rows(f"{sf}/fd_players.parquet")
    tm = _rows(f"{sf}/tm_players.parquet")
    want = set()
    for p in fd:
        kp = normalise_name_text(p["name"]) if p["name"] is not None else None
        for t in tm:
            kt = normalise_name_text(t["pretty_name"]) if t["pretty_name"] is not None else None
            if kp and kp == kt:
                want.add((p["playerID"], t["player_id"], kp, p["name"] == t["pretty_name"]))
    got = {(r["playerID"], r["player_id"], r["match_key"], r["exact"]) for r in D.run_name_reconcile(spark, sf).collect()}
    assert got == want
    exact = {(r["playerID"], r["player_id"]) for r in D.run_name_matches(spark, sf).collect()}
    assert exact <= {(a, b) for a, b, _, e in got if e}


def test_normalisation_examples():
    assert normalise_name_text("  JOSÉ   Mora ") == "jose mora"
    assert normalise_name_text("JosÃ© Mora") == "jose mora"
    assert normalise_name_text("Łukasz") == "łukasz"
    assert normalise_name_text("Straße") == "strasse"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_name_dictionary_follows_file_order(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    want = {}
    for pos, r in enumerate(_rows(f"{tables}/fd_players.parquet")):
        first = want.get(r["playerID"], (None, pos))[1]
        want[r["playerID"]] = (r["name"], first)
    got = {r["playerID"]: (r["name"], r["first_seen"]) for r in D.run_name_dictionary(spark, tables).collect()}
    assert got == want


def test_split_is_reproducible_and_independent_of_partitioning(spark, data_root):
    features = V.run_features(spark, f"{data_root}/sf0.1")
    a = {r["player_id"]: r["split"] for r in V.train_test_split(features, 42).collect()}
    b = {r["player_id"]: r["split"] for r in V.train_test_split(features.repartition(7).orderBy(F.rand(3)), 42).collect()}
    assert a == b
    n = len(a)
    tests = sum(1 for v in a.values() if v == "test")
    assert abs(tests - 0.1 * n) <= 3 * math.sqrt(0.09 * n) + 1
    c = {r["player_id"]: r["split"] for r in V.train_test_split(features, 7).collect()}
    assert c != a


def _rank_ok(values, v, p, err):
    s = sorted(values)
    n = len(s)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return any(abs(r - p * n) <= err * n + 1 for r in ranks)


def test_quantiles_exact_and_approximate(spark):
    df = spark.range(1, 1001).select(F.col("id").cast("double").alias("difference"))
    exact = approx_quantiles(df, "difference", [0.25, 0.5, 0.75], 0.0).collect()[0]
    assert (exact["q25"], exact["q50"], exact["q75"]) == (250.0, 500.0, 750.0)
    loose = approx_quantiles(df.repartition(5), "difference", [0.25, 0.5, 0.75], 0.2).collect()[0]
    values = [float(i) for i in range(1, 1001)]
    assert loose["q25"] <= loose["q50"] <= loose["q75"]
    for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
        assert _rank_ok(values, loose[name], p, 0.2)


def test_directory_store_numbers_rows_in_order(spark, sf):
    stored = D.run_csv_sink_indexed(spark, sf, as_of="2022-01-01").orderBy("_c0").collect()
    assert [r["_c0"] for r in stored] == list(range(len(stored)))
    ids = [r["playerID"] for r in stored]
    assert ids == sorted(ids, key=lambda v: (v is not None, v if v is not None else 0))


def test_full_outer_equals_plain_join(spark):
    from touchline.operators.joins import full_outer

    left = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e"), (5, "f")], "k long, lv string"
    )
    right = spark.createDataFrame(
        [(1, "x"), (3, "y"), (None, "z"), (1, "w"), (5, None)], "rk long, rv string"
    )
    def rows(df):
        return sorted(map(tuple, df.collect()), key=str)

    assert rows(full_outer(left, right, "k", "rk")) == rows(left.join(right, left.k == right.rk, "full_outer"))


def test_keyed_table_replay_changes_nothing(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    table = KeyedTable(os.path.join(tempfile.mkdtemp(), "t"), ("k",), schema)
    first = spark.createDataFrame([(1, "a"), (2, "b")], schema)
    second = spark.createDataFrame([(2, "c"), (3, "d")], schema)
    table.write_batch(first, 0)
    table.write_batch(second, 1)
    before = sorted(map(tuple, table.read(spark).collect()))
    table.write_batch(second, 1)
    assert sorted(map(tuple, table.read(spark).collect())) == before == [(1, "a"), (2, "c"), (3, "d")]
    table.compact(spark, 1)
    table.write_batch(spark.createDataFrame([(1, "e")], schema), 2)
    assert sorted(map(tuple, table.read(spark).collect())) == [(1, "e"), (2, "c"), (3, "d")]
    table.write_batch(second, 1)
    table.compact(spark, 1)
    assert sorted(map(tuple, table.read(spark).collect())) == [(1, "e"), (2, "c"), (3, "d")]


def test_keyed_table_of_totals_adds_a_replayed_batch_once(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    table = KeyedTable(os.path.join(tempfile.mkdtemp(), "t"), ("k",), schema, totals=True)
    first = spark.createDataFrame([(1, 1), (2, 2), (None, 5)], schema)
    second = spark.createDataFrame([(2, 10), (3, None), (None, 5)], schema)
    for batch, rows in enumerate([first, second]):
        table.write_batch(rows, batch)
    table.write_batch(second, 1)
    want = {(1, 1), (2, 12), (3, None), (None, 10)}
    assert set(map(tuple, table.read(spark).collect())) == want
    table.compact(spark, 1)
    table.write_and_compact(second, 1, compact_every=2)
    assert set(map(tuple, table.read(spark).collect())) == want
    table.write_and_compact(first, 2, compact_every=3)
    assert set(map(tuple, table.read(spark).collect())) == {(1, 2), (2, 14), (3, None), (None, 15)}


def test_keyed_table_compacts_on_schedule(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    table = KeyedTable(os.path.join(tempfile.mkdtemp(), "t"), ("k",), schema)
    for b in range(7):
        table.write_and_compact(spark.createDataFrame([(b % 3, b)], schema), b, compact_every=3)
    assert sorted(map(tuple, table.read(spark).collect())) == [(0, 6), (1, 4), (2, 5)]
    assert spark.read.parquet(table.path + "/_snapshots").count() == 2
