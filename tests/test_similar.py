"""Nearest neighbours against a comparison of all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.operators import neighbours
from touchline.operators.neighbours import nearest_neighbours
from touchline.plans.similar import RECORD, run_similar_players
from touchline.plans.valuation import run_features, scoring_rows


def brute(rows, k):
    """(id, rank) to (other, distance), by all distances within each group."""
    out = {}
    for one, group, point in rows:
        near = sorted((float(np.sqrt(sum((a - b) ** 2 for a, b in zip(point, other)))), i) for i, g, other in rows if g == group and i != one)
        out |= {(one, rank): (i, pytest.approx(d, abs=1e-9)) for rank, (d, i) in enumerate(near[:k], 1)}
    return out


@pytest.mark.parametrize("cell", [neighbours.CELL, 15])
def test_equals_all_distances(spark, monkeypatch, cell):
    """Points on a coarse grid give many ties; one point holds a third of all rows, and one group is smaller than k."""
    monkeypatch.setattr(neighbours, "CELL", cell)
    rng = np.random.default_rng(5)
    points = rng.integers(0, 6, (900, 3)).astype(float)
    points[:300] = points[0]
    points[-40:] = rng.normal(3, 20, (40, 3))
    groups = np.where(np.arange(900) % 7 == 0, "b", "a")
    groups[-3:] = "few"
    rows = [(int(k) * 2, str(g), p.tolist()) for k, g, p in zip(rng.permutation(900), groups, points)]
    got = nearest_neighbours(spark.createDataFrame(rows, "id long, group string, point array<double>"), 10)
    assert {(r.id, r.rank): (r.other, r.distance) for r in got.collect()} == brute(rows, 10)


def test_no_rows(spark):
    assert nearest_neighbours(spark.createDataFrame([], "id long, group string, point array<double>"), 10).count() == 0


def test_similar_players(spark, sf):
    players = scoring_rows(run_features(spark, sf)).select("player_id", "position", *[F.col(f"`{c}`").cast("double") for c in RECORD]).toPandas()
    record = players.iloc[:, 2:].to_numpy()
    record = record / record.std(axis=0, ddof=1)
    rows = [(int(i), g, r.tolist()) for i, g, r in zip(players["player_id"], players["position"], record)]
    got = {(r.player_id, r.rank): (r.similar_id, r.distance) for r in run_similar_players(spark, sf).collect()}
    assert got == brute(rows, 10)
