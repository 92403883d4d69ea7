"""Exact nearest neighbours within groups, without comparing all rows.

Rows are points. Equal points are searched for once, however many rows share
them. A bounded sample decides how space is cut into cells that hold about
`CELL` points each; every point is then put into its cell. A point's own cell
gives a first list of neighbours, and its farthest one a radius: only cells
that come within it can hold nearer ones, and only those are searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.shipping import ship_to_workers
from touchline.sources.tables import checkpointed

#: Points in a cell, about.
CELL = 1000

#: Points from which the cells of all groups are laid out.
SAMPLE = 100_000


class Cells(NamedTuple):
    """Space cut in two again and again. A part without a cut, with axis -1, is a cell.

    Part `k` is cut across `axis[k]` at `at[k]`; points up to there are in part `below[k]`, the others in the next one.
    """

    axis: np.ndarray
    at: np.ndarray
    below: np.ndarray


def cut_into_cells(points: np.ndarray, size: float) -> Cells:
    """Cells that hold about `size` of the points each, cut at the median of their widest side."""
    axis, at, below, parts = [-1], [0.0], [0], [(0, points)]
    while parts:
        part, inside = parts.pop()
        if len(inside) <= max(size, 1):
            continue
        widest = int(np.argmax(np.ptp(inside, axis=0)))
        middle = float(np.median(inside[:, widest]))
        under = inside[:, widest] <= middle
        if under.all():
            middle = float(inside[inside[:, widest] < middle, widest].max(initial=-np.inf))
            under = inside[:, widest] <= middle
        if not under.any():
            continue
        axis[part], at[part], below[part] = widest, middle, len(axis)
        parts += [(len(axis), inside[under]), (len(axis) + 1, inside[~under])]
        axis, at, below = axis + [-1, -1], at + [0.0, 0.0], below + [0, 0]
    return Cells(np.array(axis), np.array(at), np.array(below))


def cell_of(cells: Cells, points: np.ndarray) -> np.ndarray:
    part = np.zeros(len(points), dtype=np.int64)
    while (inner := np.flatnonzero(cells.axis[part] >= 0)).size:
        own = part[inner]
        part[inner] = cells.below[own] + (points[inner, cells.axis[own]] > cells.at[own])
    return part


def cells_within(cells: Cells, points: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of points and cells that are no farther apart than the point's radius."""
    found, parts = [], [(0, np.arange(len(points)), np.zeros_like(points))]
    # Rounding must not shut out a cell that just touches.
    most = radii**2 * (1 + 1e-9)
    while parts:
        part, who, gaps = parts.pop()
        if cells.axis[part] < 0:
            found.append((who, np.full(len(who), part)))
            continue
        axis, beyond = cells.axis[part], points[who, cells.axis[part]] - cells.at[part]
        for k, gap in enumerate((beyond, -beyond)):
            moved = gaps.copy()
            moved[:, axis] = np.maximum(moved[:, axis], gap)
            near = (moved**2).sum(axis=1) <= most[who]
            if near.any():
                parts.append((cells.below[part] + k, who[near], moved[near]))
    return tuple(np.concatenate(own) for own in zip(*found))


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    total = np.zeros((len(points), len(others)))
    for k in range(points.shape[1]):
        total += (points[:, k, None] - others[None, :, k]) ** 2
    return np.sqrt(total)


def nearest_neighbours(rows: DataFrame, k: int) -> DataFrame:
    """For every row its `k` nearest others of the same group: `id`, `rank` from 1, `other` and `distance`.

    `rows` has a unique bigint `id`, a text `group` and `point`, an array of
    as many finite numbers in every row. Equal distances are ranked by id.
    Rows of a small group have fewer neighbours.
    """
    ship_to_workers()
    rows = checkpointed(rows.select("id", "group", "point"))
    # The first k + 1 rows of a point are all that can be among anyone's k nearest others.
    order = F.row_number().over(Window.partitionBy("group", "point").orderBy("id"))
    first = rows.withColumn("_n", order).where(F.col("_n") <= k + 1)
    points = checkpointed(first.groupBy("group", "point").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    points = points.withColumn("number", F.monotonically_increasing_id())

    share = min(1.0, SAMPLE / max(1, points.count()))
    sample = points.select("group", "point").sample(share, seed=1).limit(2 * SAMPLE).toPandas()
    trees = {name: cut_into_cells(np.stack(own["point"].to_numpy()), CELL * share) for name, own in sample.groupby("group")}
    everywhere = Cells(np.array([-1]), np.array([0.0]), np.array([0]))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, own in batch.groupby("group"):
                yield own.assign(cell=cell_of(trees.get(name, everywhere), np.stack(own["point"].to_numpy())))

    def look_around(own: pd.DataFrame) -> pd.DataFrame:
        inside = np.stack(own["point"].to_numpy())
        held = own["ids"].map(len).to_numpy()
        who, cells = [], []
        for at in range(0, len(own), CELL):
            apart = _distances(inside[at : at + CELL], inside)
            by_distance = np.argsort(apart, axis=1)
            enough = np.cumsum(held[by_distance], axis=1) > k
            last = np.take_along_axis(by_distance, enough.argmax(axis=1)[:, None], axis=1)
            radii = np.where(enough[:, -1], np.take_along_axis(apart, last, axis=1)[:, 0], np.inf)
            found = cells_within(trees.get(own["group"].iloc[0], everywhere), inside[at : at + CELL], radii)
            who.append(found[0] + at)
            cells.append(found[1])
        return own.iloc[np.concatenate(who)][["group", "point", "number"]].assign(cell=np.concatenate(cells))

    def search(key: tuple, own: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(visitors):
            return pd.DataFrame({"number": [], "distance": [], "other": []})
        inside = np.repeat(np.stack(own["point"].to_numpy()), own["ids"].map(len), axis=0)
        ids, out = np.concatenate(own["ids"].to_numpy()), []
        for at in range(0, len(visitors), CELL):
            part = visitors.iloc[at : at + CELL]
            apart = _distances(np.stack(part["point"].to_numpy()), inside)
            nearest = np.lexsort((np.broadcast_to(ids, apart.shape), apart), axis=1)[:, : k + 1]
            distance = np.take_along_axis(apart, nearest, axis=1)
            out.append(pd.DataFrame({"number": np.repeat(part["number"].to_numpy(), nearest.shape[1]), "distance": distance.ravel(), "other": ids[nearest].ravel()}))
        return pd.concat(out)

    kept = "group string, point array<double>, number bigint"
    placed = checkpointed(points.mapInPandas(place, "group string, point array<double>, ids array<bigint>, number bigint, cell bigint"))
    visits = placed.groupBy("group", "cell").applyInPandas(look_around, f"{kept}, cell bigint")
    visits = visits.withColumnsRenamed({"group": "_group", "cell": "_cell"})
    found = placed.groupBy("group", "cell").cogroup(visits.groupBy("_group", "_cell"))
    found = found.applyInPandas(search, "number bigint, distance double, other bigint")
    nearest = F.slice(F.array_sort(F.collect_list(F.struct("distance", "other"))), 1, k + 1)
    lists = placed.select("group", "point", "number").join(found.groupBy("number").agg(nearest.alias("near")), "number")
    others = F.slice(F.filter("near", lambda x: x["other"] != F.col("id")), 1, k)
    ranked = rows.join(lists, ["group", "point"]).select("id", F.posexplode(others).alias("place", "found"))
    return ranked.select("id", (F.col("place") + 1).alias("rank"), "found.other", "found.distance")
