"""Passages of benchmark items inside documents, by multi-pattern search over words.

The patterns are the windows of an item: every run of ten consecutive words,
or the whole item when it has fewer. They are searched for the way Wu and
Manber do it, with words as the alphabet. A shift table tells for each block
of two words how far the next possible end of a pattern is, so most of a
document is skipped; where the shift is zero, the block selects the few
patterns that end with it, and the words themselves are compared.

Benchmarks are searched for in blocks of at most `BLOCK_BYTES` of item text,
so the tables held by a task stay bounded however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.shipping import ship_to_workers
from touchline.llm.tables import stored
from touchline.llm.words import byte_classes, hashed_words, in_parts, mix

#: Bytes that end a word: everything in ASCII but digits and letters.
WORDS = byte_classes(bytes(set(range(128)) - set(b"0123456789abcdefghijklmnopqrstuvwxyz")))

#: Item text searched for in one pass over the documents. Its tables take about a hundred times as much memory.
BLOCK_BYTES = 2 << 20

FOUND = "struct<n_words:bigint,hits:array<struct<start:bigint,end:bigint>>,items:array<string>>"

_SHIFT_BITS = 18


class PatternTables:
    """Shift and suffix tables for patterns of one length in words."""

    def __init__(self, length: int, patterns: dict[bytes, set[str]], hashes: dict[bytes, np.ndarray]) -> None:
        self.length = length
        self.patterns = patterns
        self.block = min(2, length)
        furthest = length - self.block + 1
        self.shifts = np.full(1 << _SHIFT_BITS, min(furthest, 255), dtype=np.uint8)
        blocks = self.keys(np.array([hashes[p] for p in patterns]))
        for place in range(blocks.shape[1]):
            np.minimum.at(self.shifts, blocks[:, place], min(blocks.shape[1] - 1 - place, 255))

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """The table entry of the block that ends at each word, from the first complete block on."""
        if self.block == 2:
            hashes = mix(hashes[..., :-1]) ^ hashes[..., 1:]
        return (hashes >> np.uint64(64 - _SHIFT_BITS)).astype(np.int64)

    def search(self, hashes: np.ndarray, text_of) -> Iterator[tuple[int, set[str]]]:
        """First word and items of each occurrence. `text_of(a, b)` joins the words from a to b."""
        if len(hashes) < self.length:
            return
        shifts = self.shifts[self.keys(hashes)].tobytes()
        at, end = self.length - self.block, len(shifts)
        while at < end:
            if shift := shifts[at]:
                at += shift
                continue
            first = at + self.block - self.length
            if items := self.patterns.get(text_of(first, first + self.length)):
                yield first, items
            at += 1


def pattern_tables(items: list[tuple[str | None, str | None]], window: int) -> list[PatternTables]:
    """Tables for the windows of all items, one per pattern length that occurs."""
    found = hashed_words(pa.array([text for _, text in items], type=pa.large_string()), WORDS)
    by_length: dict[int, tuple[dict, dict]] = {}
    for k, (item, _) in enumerate(items):
        own = found.of(k)
        length = min(window, own.stop - own.start)
        for first in range(own.start, own.stop - length + 1 if length else own.start):
            patterns, hashes = by_length.setdefault(length, ({}, {}))
            pattern = _joined(found, first, first + length)
            patterns.setdefault(pattern, set()).add(item)
            hashes[pattern] = found.hashes[first : first + length]
    return [PatternTables(length, *tables) for length, tables in sorted(by_length.items())]


def _joined(found, first: int, end: int) -> bytes:
    return b" ".join(found.data[a:b].tobytes() for a, b in zip(found.starts[first:end], found.ends[first:end]))


def _search(texts: pa.Array, tables: list[PatternTables], before: list[dict]) -> list[dict]:
    """What `tables` and earlier tables have found in each text."""
    rows = []
    for part in in_parts(texts):
        found = hashed_words(part, WORDS)
        for k in range(len(part)):
            own = found.of(k)
            earlier = before[len(rows)]
            hits, items = [(x["start"], x["end"]) for x in earlier["hits"]], set(earlier["items"])
            for table in tables:
                for first, named in table.search(found.hashes[own], lambda a, b, at=own.start: _joined(found, at + a, at + b)):
                    hits.append((first, first + table.length))
                    items |= named
            rows.append({"n_words": own.stop - own.start, "hits": merged(hits), "items": sorted(x for x in items if x is not None)})
    return rows


def merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Overlapping and touching spans as one, in order."""
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def _searched(text: Column, tables: list[PatternTables], *before: Column) -> Column:
    kind = pa.struct(
        [
            ("n_words", pa.int64()),
            ("hits", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ("items", pa.list_(pa.string())),
        ]
    )

    def first(texts: pa.Array) -> pa.Array:
        return pa.array(_search(texts, tables, [{"hits": [], "items": []}] * len(texts)), type=kind)

    def again(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        return pa.array(_search(texts, tables, earlier.to_pylist()), type=kind)

    first.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    again.__annotations__ = {"texts": pa.Array, "earlier": pa.Array, "return": pa.Array}
    return F.arrow_udf(again if before else first, FOUND)(text, *before)


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items in blocks of bounded size; only one block is in the driver's memory at a time."""
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((item, text))
        size += len(text or "")
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, name: str = "passages") -> DataFrame:
    """`docs` with a struct column `name` that tells which benchmark passages each text repeats.

    Words are `[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+` with A-Z read as a-z. The
    struct holds `n_words`; `hits`, the word ranges (end exclusive) covered by
    occurrences of a window, merged; and `items`, the ids of the items found,
    sorted as strings. Null texts have no words and match nothing, and so do
    items without words. An item without an id marks hits but is not named;
    rows that share an id are one item. Repeated documents and rows without an
    id are searched like any other.
    """
    ship_to_workers()
    before: list[Column] = []
    for items in _item_blocks(benchmark):
        docs = stored(docs, "passages") if before else docs
        docs = docs.withColumn(name, _searched(F.col("text"), pattern_tables(items, window), *before))
        before = [F.col(name)]
    return docs


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that repeat no benchmark passage, unchanged."""
    searched = find_passages(docs, benchmark, window, "_passages")
    return searched.where(F.size("_passages.hits") == 0).drop("_passages")


def run_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its words, those inside benchmark passages, and the items they come from."""
    folder = tables_dir.rstrip("/")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id", "passages.*")
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
