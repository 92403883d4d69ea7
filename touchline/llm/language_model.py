"""Stupid-backoff scores of documents, from counts of all their words and word pairs.

The count table is partitioned by hash. Documents are gathered into blocks of
about a million words, and a block asks for the counts of its different words and
pairs only: each is sent to its partition of the table once for the whole block,
however common it is, and comes back with its count over all documents. The
block then scores its documents by themselves. Numbers travel packed, since a
row for every pair of every document would take many times the room of the texts.

Since the corpus is scored with its own counts, a document's own mentions of a
pair are taken out of all counts when that pair is scored: one that no other
document has backs off to the word alone, so odd texts score low even though
they are part of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.shipping import ship_to_workers
from touchline.llm.tables import stored
from touchline.llm.words import hashed_words, in_parts, mix

#: Factor for a pair that no other document has.
BACKOFF = 0.4

#: Words gathered into one block, about; a longer text is a block of its own.
BLOCK_WORDS = 1 << 20

#: Words and pairs in one partition of the count table, about.
PART_GRAMS = 1 << 21


def packed(values: np.ndarray) -> bytes:
    """Numbers compressed with their first bytes together, then their second ones, and so on."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, size: int, dtype: type) -> np.ndarray:
    """The `size` numbers of a packed text."""
    width = np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).reshape(-1).view(dtype)


class Grams(NamedTuple):
    """The different words and pairs of a block.

    `keys` has the hashes of `n_words` words, then those of the pairs, and
    `counts` how often each occurs. `pair` is the number of the pair that ends
    at each word of the texts, or -1 at the first word of a text.
    """

    n_words: int
    keys: np.ndarray
    counts: np.ndarray
    pair: np.ndarray


def grams(vocabulary: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> Grams:
    """Words and pairs of texts that are given as numbers of words in a vocabulary of hashes."""
    inner = np.ones(len(words), dtype=bool)
    inner[(np.cumsum(lengths) - lengths)[lengths > 0]] = False
    at = np.flatnonzero(inner)
    size = max(len(vocabulary), 1)
    pairs, number, n_pair = np.unique(words[at - 1].astype(np.int64) * size + words[at], return_inverse=True, return_counts=True)
    pair = np.full(len(words), -1, dtype=np.int64)
    pair[at] = number
    hashes = mix(vocabulary[pairs // size] * np.uint64(0x9E3779B97F4A7C15) + vocabulary[pairs % size])
    n_word = np.bincount(words, minlength=len(vocabulary))
    return Grams(len(vocabulary), np.concatenate([vocabulary, hashes]), np.concatenate([n_word, n_pair]), pair)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents gathered into blocks: their ids and lengths, the different words' hashes, and all words as numbers of those."""
    ids, lengths, hashes, size = [], [], [], 0

    def block() -> pa.RecordBatch:
        vocabulary, number, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        order = np.argsort(-times, kind="stable")
        place = np.empty(len(order), dtype=np.int32)
        place[order] = np.arange(len(order), dtype=np.int32)
        every = pa.concat_arrays(ids)
        row = {
            "ids": pa.ListArray.from_arrays(pa.array([0, len(every)], pa.int32()), every),
            "lengths": pa.array([packed(np.concatenate(lengths))]),
            "n_words": pa.array([len(number)]),
            "n_vocabulary": pa.array([len(order)]),
            "vocabulary": pa.array([packed(vocabulary[order])]),
            "words": pa.array([packed(place[number])]),
        }
        return pa.RecordBatch.from_arrays(list(row.values()), list(row))

    for batch in batches:
        done = 0
        for texts in in_parts(batch.column("text")):
            found = hashed_words(texts)
            ids.append(batch.column("doc_id").slice(done, len(texts)))
            lengths.append(np.diff(found.first))
            hashes.append(found.hashes)
            done, size = done + len(texts), size + len(found.hashes)
            if size >= BLOCK_WORDS:
                yield block()
                ids, lengths, hashes, size = [], [], [], 0
    if ids:
        yield block()


def _read(block: dict) -> tuple[np.ndarray, np.ndarray, Grams]:
    """A stored block's words, the lengths of its texts, and its grams."""
    words = unpacked(block["words"], block["n_words"], np.int32)
    lengths = unpacked(block["lengths"], len(block["ids"]), np.int64)
    return words, lengths, grams(unpacked(block["vocabulary"], block["n_vocabulary"], np.uint64), words, lengths)


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    """The partition of the count table that holds each key, in the keys' own order."""
    return (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)


def _summed(asked: pa.Table) -> pa.Table:
    """Counts over all blocks, for the keys of one partition that each block asks for."""
    sizes = asked.column("size").to_numpy()
    keys = [np.cumsum(unpacked(k.as_py(), n, np.uint64), dtype=np.uint64) for k, n in zip(asked.column("keys"), sizes)]
    counts = [unpacked(c.as_py(), n, np.int64) for c, n in zip(asked.column("counts"), sizes)]
    different, number = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.zeros(len(different), dtype=np.int64)
    np.add.at(totals, number, np.concatenate(counts))
    answers = np.split(totals[number], np.cumsum(sizes)[:-1])
    return asked.select(["block", "part", "size"]).append_column("totals", pa.array([packed(a) for a in answers], pa.binary()))


def log_scores(words: np.ndarray, lengths: np.ndarray, found: Grams, totals: np.ndarray, every: int) -> np.ndarray:
    """The sum of each text's log scores. `totals` has the corpus's counts of the grams, `every` its number of words."""
    text = np.repeat(np.arange(len(lengths)), lengths)
    inner = found.pair >= 0
    _, number, times = np.unique(text * np.int64(len(totals) + 1) + found.pair, return_inverse=True, return_counts=True)
    own = times[number]
    others = np.zeros(len(words), dtype=np.int64)
    others[inner] = totals[found.n_words + found.pair[inner]] - own[inner]
    context = np.maximum(totals[np.roll(words, 1)] - own, others)
    alone = np.where(inner, BACKOFF, 1.0) * np.maximum(totals[words] - own, 0.5) / every
    score = np.log(np.where(others > 0, others / np.maximum(context, 1), alone))
    return np.bincount(text, weights=score, minlength=len(lengths)).astype(np.float64)


def backoff_scores(docs: DataFrame) -> DataFrame:
    """`doc_id`, `n_words` and `score`, the mean log score of a document's words.

    Words are `[^\\x20\\x09-\\x0D]+` in lower case. The first word of a text is
    scored alone. A word without other mentions counts as half a one. Rows
    that share an id give one result, the mean over the words of all of them,
    though each counts as another document to the rest. A document without
    words, or without an id, has no score. Everything is counted over all
    documents; other columns are ignored, and an empty table gives an empty
    result.
    """
    ship_to_workers(docs.sparkSession)
    text = F.when(F.col("doc_id").isNotNull(), F.lower("text")).alias("text")
    id_type = docs.schema["doc_id"].dataType
    layout = T.StructType([
        T.StructField("ids", T.ArrayType(id_type)), T.StructField("lengths", T.BinaryType()),
        T.StructField("n_words", T.LongType()), T.StructField("n_vocabulary", T.LongType()),
        T.StructField("vocabulary", T.BinaryType()), T.StructField("words", T.BinaryType()),
    ])
    blocks = stored(docs.select("doc_id", text).mapInArrow(_blocks, layout).withColumn("block", F.monotonically_increasing_id()), "word_blocks")
    every = blocks.agg(F.sum("n_words")).first()[0] or 0
    parts = 2 * every // PART_GRAMS + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for k in range(len(batch)) for row in batch.slice(k, 1).to_pylist()):
            _, _, found = _read(block)
            order = np.argsort(found.keys)
            keys, counts = found.keys[order], found.counts[order].astype(np.int64)
            part, first, sizes = np.unique(_part(keys, parts), return_index=True, return_counts=True)
            ends = first + sizes
            rows = {
                "block": pa.array(np.full(len(part), block["block"])),
                "part": pa.array(part.astype(np.int64)),
                "size": pa.array(sizes.astype(np.int64)),
                "keys": pa.array([packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in zip(first, ends)], pa.binary()),
                "counts": pa.array([packed(counts[a:b]) for a, b in zip(first, ends)], pa.binary()),
            }
            yield pa.RecordBatch.from_arrays(list(rows.values()), list(rows))

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        ids = block.column("ids").combine_chunks().flatten()
        words, lengths, found = _read(block.to_pylist()[0])
        totals = np.zeros(len(found.keys), dtype=np.int64)
        answers = answers.sort_by("part")
        if len(answers):
            sizes = answers.column("size").to_numpy()
            totals[np.argsort(found.keys)] = np.concatenate([unpacked(t.as_py(), n, np.int64) for t, n in zip(answers.column("totals"), sizes)])
        sums = log_scores(words, lengths, found, totals, every)
        return pa.table({"doc_id": ids, "n_words": lengths, "total": sums})

    asked = blocks.mapInArrow(ask, "block bigint, part bigint, size bigint, keys binary, counts binary")
    totals = asked.groupBy("part").applyInArrow(_summed, "block bigint, part bigint, size bigint, totals binary")
    result = T.StructType([T.StructField("doc_id", id_type), T.StructField("n_words", T.LongType()), T.StructField("total", T.DoubleType())])
    sums = blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, result)
    words = F.sum("n_words")
    return sums.groupBy("doc_id").agg(words.alias("n_words"), F.when(words > 0, F.sum("total") / words).alias("score"))


def run_backoff_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How usual the wording of every document is, by the counts of all others."""
    return backoff_scores(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
