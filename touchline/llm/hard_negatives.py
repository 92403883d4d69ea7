"""Hard negatives for training embeddings, found by a vertical scan of the vectors.

For an anchor and each of its positives, its nearest vectors of the same label,
hard negatives are the vectors of other labels that score nearly as high as the
positive. Both searches ask for the highest scores within a window, which is
open for the positives and ends at the positive's own score for the negatives.

A search reads a block of vectors by columns, those first where the anchor is
largest. After every few columns, the smallest and largest values of the
columns still to come bound what each vector can score, and the vectors that
can no longer be among the highest of any window are dropped. Few are left when
the scores are complete.

Anchors are taken in groups of bounded size, which are sent to all tasks; each
task then reads its share of the vectors once and returns only the best it has
found for each window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.shipping import ship_to_workers
from touchline.llm.tables import stored
from touchline.sources.tables import scratch_path

#: Anchors searched in one pass over the vectors, about.
ANCHORS = 4096

#: Columns read between two looks at the bounds.
STEP = 8

_OPEN = np.iinfo(np.int64)


class Vectors(NamedTuple):
    """Vectors by columns, with their ids and labels."""

    ids: np.ndarray
    labels: np.ndarray
    columns: np.ndarray


class Windows(NamedTuple):
    """Ranges of scores, ends included, and the number of the anchor that each belongs to, in ascending order."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


def by_columns(batch: pa.RecordBatch | pa.Table, scale: int) -> Vectors:
    """The complete, finite vectors of a batch, each component times `scale` and rounded down."""
    ids, labels, lists = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in batch.columns)
    offsets = lists.offsets.to_numpy()
    lengths = np.diff(offsets)
    rows = np.zeros((len(lists), int(lengths.max(initial=0))))
    values = lists.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]] if len(lists) else []
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = values
    whole = np.isfinite(rows).all(axis=1)
    columns = np.ascontiguousarray(np.floor(rows[whole] * scale).astype(np.int64).T)
    return Vectors(ids.to_numpy()[whole], labels.to_numpy()[whole], columns)


def scan(columns: np.ndarray, anchor: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of `rows` that may be among the `most` highest of a window (`low` to `high`), and their exact scores."""
    size = min(len(anchor), len(columns))
    order = np.argsort(-np.abs(anchor[:size]), kind="stable")
    ends = anchor[order] * np.stack([columns.min(axis=1)[order], columns.max(axis=1)[order]])
    least, greatest = (np.append(np.cumsum(own[::-1])[::-1], 0) for own in (ends.min(axis=0), ends.max(axis=0)))
    scores = np.zeros(len(rows), dtype=np.int64)
    for k in range(0, size, STEP):
        now = order[k : k + STEP]
        scores += anchor[now] @ columns[now[:, None], rows]
        rest = min(k + STEP, size)
        lower, upper = scores + least[rest], scores + greatest[rest]
        wanted = np.zeros(len(rows), dtype=bool)
        for floor, top in zip(low, high):
            sure = lower[upper <= top]
            if len(sure) >= most:
                floor = max(floor, np.partition(sure, -most)[-most])
            wanted |= (upper >= floor) & (lower <= top)
        rows, scores = rows[wanted], scores[wanted]
    return rows, scores


def _search(vectors: DataFrame, anchors: Vectors, windows: Windows, same_label: bool, most: int, scale: int) -> DataFrame:
    """The `most` highest scores in each window, over all vectors of the anchor's label or of all other labels."""
    ship_to_workers()
    first = np.searchsorted(windows.anchor, np.arange(len(anchors.ids) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, dtype=np.int64)
        best = [(nothing, nothing)] * len(windows.anchor)
        floors = windows.low.copy()
        for batch in batches:
            block = by_columns(batch, scale)
            if not len(block.ids):
                continue
            for k in np.unique(windows.anchor):
                own = slice(first[k], first[k + 1])
                rows = np.flatnonzero(((block.labels == anchors.labels[k]) == same_label) & (block.ids != anchors.ids[k]))
                rows, scores = scan(block.columns, anchors.columns[:, k], rows, floors[own], windows.high[own], most)
                for w in range(own.start, own.stop):
                    inside = (scores >= floors[w]) & (scores <= windows.high[w])
                    found, ids = np.append(best[w][0], scores[inside]), np.append(best[w][1], block.ids[rows[inside]])
                    order = np.lexsort((ids, -found))[:most]
                    best[w] = found[order], ids[order]
                    if len(order) == most:
                        floors[w] = max(floors[w], found[order[-1]])
        window = np.repeat(np.arange(len(best)), [len(ids) for _, ids in best])
        scores, ids = (np.concatenate([nothing, *(own[k] for own in best)]) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(window), pa.array(scores), pa.array(ids)], ["window", "score", "id"])

    found = vectors.mapInArrow(run, "window bigint, score bigint, id bigint")
    rank = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, scale: int = 256
) -> DataFrame:
    """Negatives ranked from 1 for every anchor and each of its positives.

    `vectors` has `vec_id`, an integer `label` and `embedding`, an array of
    numbers; `is_anchor` chooses the anchors among them. Each component is
    multiplied by `scale` and rounded down, and a score is the inner product
    of two such vectors, which has to fit 64 bits. An anchor's positives are
    the `positives` vectors of its label with the highest scores, and its
    negatives those of other labels with at least `least` percent of the
    positive's score and at most all of it; there are none where that score is
    negative. Among equal scores the smaller `vec_id` comes first. Fewer come
    back where there are no more.

    Rows with a null id, label or vector, or with a component that is null or
    not finite, take no part. The shorter of two vectors counts as filled up
    with zeros. Rows that repeat an id are vectors of their own, but none is
    matched with an anchor of its own id. Other columns are ignored, and an
    empty table gives an empty result.
    """
    complete = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    columns = F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "embedding"
    chosen = vectors.where(complete & is_anchor).select(*columns)
    passes = chosen.count() // ANCHORS + 1
    chosen = stored(chosen.withColumn("pass", F.pmod(F.xxhash64("vec_id"), F.lit(passes))), "anchors")
    vectors = vectors.where(complete).select(*columns)
    path = scratch_path(vectors.sparkSession, "negatives")
    for k in range(passes):
        anchors = by_columns(chosen.where(F.col("pass") == k).drop("pass").toArrow(), scale)
        _one_pass(vectors, anchors, positives, negatives, least, scale).write.mode("append").parquet(path)
    return vectors.sparkSession.read.parquet(path)


def _one_pass(vectors: DataFrame, anchors: Vectors, positives: int, negatives: int, least: int, scale: int) -> DataFrame:
    """The result for one group of anchors."""
    every = np.arange(len(anchors.ids))
    anywhere = Windows(every, np.full(len(every), _OPEN.min), np.full(len(every), _OPEN.max))
    # At most `positives` rows for each anchor of the group.
    found = _search(vectors, anchors, anywhere, True, positives, scale).orderBy("window", "rank").toArrow()
    owner, scores, ids = (found[name].to_numpy() for name in ("window", "score", "id"))
    nearly = Windows(owner, -(-scores * least // 100), scores)
    names = pa.table({"window": np.arange(len(ids)), "anchor_id": anchors.ids[owner], "positive_id": ids, "positive_score": scores})
    named = F.broadcast(vectors.sparkSession.createDataFrame(names))
    found = _search(vectors, anchors, nearly, False, negatives, scale).join(named, "window")
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
