"""Hard negatives against a comparison of every anchor with all vectors. All vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from touchline.llm import hard_negatives as module
from touchline.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def brute(rows, every, positives=5, negatives=5, least=80):
    whole = [
        (k, label, [math.floor(256 * x) for x in vector])
        for k, label, vector in rows
        if None not in (k, label, vector) and all(x is not None and math.isfinite(x) for x in vector)
    ]
    out = []
    for a, label, anchor in whole:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(anchor, vector)), k, own) for k, own, vector in whole if k != a)
        same = [(-s, k) for s, k, own in scored if own == label][:positives]
        for score, positive in same:
            near = [(-s, k) for s, k, own in scored if own != label and least * score <= -100 * s <= 100 * score][:negatives]
            out += [(a, positive, rank, k, score, s) for rank, (s, k) in enumerate(near, 1)]
    return sorted(out)


def made_up_vectors():
    """Clusters shared by several labels, copies of one vector, short vectors, and rows with nulls and odd numbers."""
    rng = random.Random(13)
    # Powers of two and their halves are exact in single precision.
    number = lambda spread: rng.randrange(-spread, spread + 1) / 1024
    centers = [[number(700) for _ in range(20)] for _ in range(6)]
    rows = [[k, rng.randrange(4), [x + number(200) for x in rng.choice(centers)]] for k in range(900)]
    for k in range(300, 420):
        rows[k][2] = rows[300][2]
    rows[5][1], rows[10][2], rows[11][2], rows[20][2] = None, None, [], rows[20][2][:7]
    rows[30][2] = [None, *rows[30][2][1:]]
    rows[31][2], rows[40][2] = [math.nan] * 20, [math.inf] * 20
    return [tuple(row) for row in rows] + [(None, 1, rows[0][2])]


@pytest.mark.parametrize(("anchors", "batch"), [(module.ANCHORS, 10_000), (20, 128)])
def test_result_equals_all_comparisons(spark, monkeypatch, anchors, batch):
    monkeypatch.setattr(module, "ANCHORS", anchors)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, SCHEMA).withColumn("rank", F.lit("own")).withColumn("window", F.lit(0))
    try:
        got = hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got)) == brute(rows, 10)
    assert len(got) > 500


def test_empty_and_single_rows(spark):
    rows = [(0, 1, [1.0, 0.0]), (0, 1, [1.0, 0.0]), (7, 1, [1.0, 0.5]), (8, 2, [0.875, 0.0])]
    table = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives(table, F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, got)) == [(0, 7, 1, 8, 65536, 57344)] * 2
    assert hard_negatives(table, F.lit(False)).count() == 0
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
