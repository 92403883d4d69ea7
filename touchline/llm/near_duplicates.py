"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its distinct word shingles. Each shingle is hashed
once and falls into one of `BINS` bins, which keep their smallest hash; an
empty bin copies a bin drawn for it by a fixed random order (optimal
densification). Runs of `ROWS` bins are the bands. Two documents with
similarity 0.8 share none of the 42 bands with probability 3e-6.

Documents that share a band are candidates. Instead of all pairs, a bucket
yields a star: every member is compared with the bucket's hub, the member
that shares most buckets with others, which is usually the text the others
were copied from. Links are confirmed on the full shingle sets. Where members
of a bucket are still in different groups after that, they are compared on
their full sets, in blocks of bounded size that return only links which join
two groups, so that no link depends on the choice of the hub.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.shipping import ship_to_workers
from touchline.llm.components import connected_components
from touchline.llm.tables import stored
from touchline.llm.words import hashed_words, in_parts, mix, shingles

ROWS = 6
BANDS = 42
BINS = ROWS * BANDS

#: How far an estimate from signatures may lie below the true similarity: 3.5 standard errors.
TOLERANCE = 0.08

#: Shingles of a bucket's members compared in one place, about; twice as many where two blocks meet.
BLOCK = 1 << 21

SKETCH = "struct<n_shingles:bigint,shingle_set:binary,bands:array<bigint>,signature:binary>"

#: For each bin, all bins in a random order: where an empty bin looks for a value.
_DONORS = np.argsort(mix(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS), axis=1)
_BAND_SEEDS = mix(np.arange(1, BANDS + 1, dtype=np.uint64))


def one_permutation_minhash(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each bin for sorted distinct shingle hashes (one at least), all bins filled."""
    bins, first = np.unique(hashes % np.uint64(BINS), return_index=True)
    values = np.zeros(BINS, dtype=np.uint64)
    full = np.zeros(BINS, dtype=bool)
    values[bins.astype(np.int64)] = hashes[first] // np.uint64(BINS)
    full[bins.astype(np.int64)] = True
    empty = np.flatnonzero(~full)
    donors = _DONORS[empty]
    values[empty] = values[donors[np.arange(len(empty)), full[donors].argmax(axis=1)]]
    return values


def _sketches(texts: pa.Array, words: int) -> list[dict]:
    rows = []
    for part in in_parts(texts):
        found = hashed_words(part)
        for k in range(len(part)):
            hashes = shingles(found.hashes[found.of(k)], words)
            if not len(hashes):
                rows.append({"n_shingles": 0})
                continue
            values = one_permutation_minhash(hashes)
            keys = _BAND_SEEDS
            for row in values.reshape(BANDS, ROWS).T:
                keys = mix(keys ^ row)
            digest = np.array([hashes.sum(), mix(hashes ^ _BAND_SEEDS[0]).sum()], dtype=np.uint64)
            rows.append(
                {
                    "n_shingles": len(hashes),
                    "shingle_set": digest.tobytes(),
                    "bands": keys.view(np.int64),
                    "signature": values.astype(np.uint8).tobytes(),
                }
            )
    return rows


def sketch(text: Column, words: int) -> Column:
    """Set size, a digest of the set, band keys and one byte per bin, from the whole text."""
    ship_to_workers()
    kind = pa.struct(
        [("n_shingles", pa.int64()), ("shingle_set", pa.binary()), ("bands", pa.list_(pa.int64())), ("signature", pa.binary())]
    )

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(_sketches(texts, words), type=kind)

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, SKETCH)(text)


def similarity(one: Column, other: Column, words: int) -> Column:
    """Jaccard similarity of the full shingle sets of two texts."""
    ship_to_workers()

    def run(ones: pa.Array, others: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(ones, others):
            found = hashed_words(pa.array([a.as_py(), b.as_py()], type=pa.large_string()))
            left, right = (shingles(found.hashes[found.of(k)], words) for k in (0, 1))
            common = len(np.intersect1d(left, right, assume_unique=True))
            out.append(common / max(1, len(left) + len(right) - common))
        return pa.array(out, type=pa.float64())

    run.__annotations__ = {"ones": pa.Array, "others": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "double")(one, other)


def shingle_hashes(text: Column, words: int) -> Column:
    """The distinct shingles of a whole text, as hashes."""
    ship_to_workers()

    def run(texts: pa.Array) -> pa.Array:
        found = [shingles(hashed_words(texts.slice(k, 1)).hashes, words).view(np.int64) for k in range(len(texts))]
        return pa.array(found, type=pa.list_(pa.int64()))

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "array<bigint>")(text)


def joining_links(groups: np.ndarray, signatures: np.ndarray, hashes: np.ndarray, starts: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links between members of different groups, fewer than there are groups, that join the same ones as all links.

    The set of member `k` begins at `starts[k]` in `hashes` and ends where the next one begins. Each member that has
    been reached is compared with those that have not: by size, by signature, and on the full sets where both agree.
    """
    distinct, places = np.unique(hashes, return_inverse=True)
    sizes = np.diff(np.append(starts, len(hashes)))
    links, waiting, within = [], [], np.zeros(len(distinct), dtype=bool)
    rest = np.arange(len(groups))
    while len(rest):
        if not waiting:
            found = groups[rest] == groups[rest[0]]
            waiting, rest = rest[found].tolist(), rest[~found]
            continue
        one = waiting.pop()
        size = sizes[one]
        near = rest[(sizes[rest] >= least * size - 1) & (sizes[rest] * least <= size + 1)]
        near = near[(signatures[near] == signatures[one]).mean(axis=1) >= least - TOLERANCE]
        if not len(near):
            continue
        own = places[starts[one] : starts[one] + size]
        within[own] = True
        common = np.array([np.count_nonzero(within[places[starts[k] : starts[k] + sizes[k]]]) for k in near])
        within[own] = False
        near = near[common >= (least - 1e-12) * (sizes[near] + size - common)]
        if len(near):
            new, first = np.unique(groups[near], return_index=True)
            links += [(one, int(other)) for other in near[first]]
            found = np.isin(groups[rest], new)
            waiting, rest = waiting + rest[found].tolist(), rest[~found]
    return links


def _joined(members: Column, least: float) -> Column:
    """The links that join the groups of a block's members."""
    ship_to_workers()
    kind = pa.list_(pa.struct([("one", pa.int64()), ("other", pa.int64())]))

    def run(blocks: pa.Array) -> pa.Array:
        out = []
        for block in blocks:
            rows = block.values
            node, group = (rows.field(c).to_numpy() for c in ("node", "component"))
            bins = np.frombuffer(b"".join(rows.field("signature").to_pylist()), dtype=np.uint8).reshape(-1, BINS)
            sets = rows.field("shingles")
            starts = sets.offsets.to_numpy()[:-1] - sets.offsets[0].as_py()
            found = joining_links(group, bins, sets.flatten().to_numpy(), starts, least)
            out.append([{"one": node[a], "other": node[b]} for a, b in found])
        return pa.array(out, type=kind)

    run.__annotations__ = {"blocks": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "array<struct<one:bigint,other:bigint>>")(members)


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, least: float) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    one = texts.select(F.col("node").alias("one"), F.col("text").alias("text_one"))
    other = texts.select(F.col("node").alias("other"), F.col("text").alias("text_other"))
    both = pairs.join(one, "one").join(other, "other")
    return both.where(similarity(F.col("text_one"), F.col("text_other"), words) >= least - 1e-12).select("one", "other")


def _estimated(pairs: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """The pairs whose signatures agree in `least` of all bins."""
    bins = nodes.select("node", "signature")
    both = pairs.join(bins.toDF("one", "bins_one"), "one").join(bins.toDF("other", "bins_other"), "other")
    ship_to_workers()

    def run(ones: pa.Array, others: pa.Array) -> pa.Array:
        left, right = (np.frombuffer(b"".join(x.to_pylist()), dtype=np.uint8).reshape(-1, BINS) for x in (ones, others))
        return pa.array((left == right).mean(axis=1))

    run.__annotations__ = {"ones": pa.Array, "others": pa.Array, "return": pa.Array}
    return both.where(F.arrow_udf(run, "double")("bins_one", "bins_other") >= least).select("one", "other")


def _grouped(docs: DataFrame, words: int, least: float) -> DataFrame:
    """`doc_id`, `text_hash`, `n_shingles` and the number of its group for every row; null without shingles."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), sketch(F.col("text"), words).alias("s"))
    rows = stored(rows.select("doc_id", "text_hash", "s.*"), "sketches")

    # Equal sets are one node. Storing the nodes fixes their numbers.
    nodes = rows.where("n_shingles > 0").groupBy("shingle_set").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"),
        F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("bands").alias("bands"),
        F.any_value("signature").alias("signature"),
    )
    nodes = stored(nodes.select(F.monotonically_increasing_id().alias("node"), "shingle_set", "first.*", "n_shingles", "bands", "signature"), "nodes")

    keys = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.sum("n_shingles").alias("total")).where("size > 1")
    members = stored(keys.select("node", "bucket").join(shared, "bucket"), "members")
    weights = members.groupBy("node").agg(F.sum("size").alias("weight"))
    hubs = members.join(weights, "node").groupBy("bucket").agg(F.max(F.struct("weight", "node")).alias("hub"))
    star = members.join(hubs, "bucket").select(F.least("node", "hub.node").alias("one"), F.greatest("node", "hub.node").alias("other"))
    star = _estimated(star.where("one < other").distinct(), nodes, least - TOLERANCE)

    wanted = nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", "doc_id", "text_hash")
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), "text")
    texts = wanted.join(texts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
    texts = stored(texts.select("node", "text").dropDuplicates(["node"]), "texts")

    links = stored(_confirmed(star, texts, words, least), "links")
    groups = connected_components(links)
    more = stored(_remaining_links(members, nodes, texts, groups, words, least), "links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    named = nodes.select("node", "shingle_set").join(groups, "node", "left").select("shingle_set", F.coalesce("component", "node").alias("group"))
    return rows.select("doc_id", "text_hash", "n_shingles", "shingle_set").join(named, "shingle_set", "left").drop("shingle_set")


def _remaining_links(members: DataFrame, nodes: DataFrame, texts: DataFrame, groups: DataFrame, words: int, least: float) -> DataFrame:
    """Links that join different groups within a bucket, found on the full sets in blocks of bounded size."""
    component = F.coalesce("component", "node").alias("component")
    placed = members.join(groups, "node", "left").select("bucket", "total", "node", component)
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = stored(placed.join(mixed.select("bucket"), "bucket", "left_semi"), "mixed")
    sets = texts.join(placed.select("node").distinct(), "node", "left_semi").join(nodes.select("node", "signature"), "node")
    sets = sets.select("node", "signature", shingle_hashes(F.col("text"), words).alias("shingles"))
    blocks = F.ceil(F.col("total") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    met = (
        placed.select("bucket", "node", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("with"))
        .join(stored(sets, "sets"), "node")
        .groupBy("bucket", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"))
        .agg(F.collect_list(F.struct("node", "component", "signature", "shingles")).alias("members"))
    )
    return met.select(F.explode(_joined(F.col("members"), least)).alias("link")).select("link.*").distinct()


def duplicate_groups(docs: DataFrame, words: int = 5, least: float = 0.8) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    `docs` has `doc_id`, of any type with an order, and `text`; other columns
    are ignored. One row comes back per input row: `doc_id`, `text_hash` (of
    the text, to tell rows that share an id apart), `n_shingles` and
    `component`, the smallest id among all documents that it is connected to
    by links of similarity `least` or more. Words are `[^\\x20\\x09-\\x0D]+`
    with A-Z read as a-z; a text with fewer than `words` words is one shingle.
    A null or blank text has no shingles, is linked with nothing and has a
    null `component`. A document without an id takes part like any other; a
    group of only such documents has no name. Different texts under one id are
    documents of their own. An empty table gives an empty result.
    """
    groups = stored(_grouped(docs, words, least), "groups")
    names = groups.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("component"))
    return groups.join(names, "group", "left").select("doc_id", "text_hash", "n_shingles", "component")


def keep_one_each(docs: DataFrame, words: int = 5, least: float = 0.8) -> DataFrame:
    """`docs` with one document of each group of near-duplicates, the one with the smallest id.

    Documents without words stay. Rows that repeat an id and a text are one
    document, and different texts under one id are two. Among documents
    without an id, or with the same one, the smallest text hash decides.
    """
    groups = _grouped(docs, words, least)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    # Documents without words are groups of their own.
    alone = F.when(F.col("group").isNull(), F.struct("doc_id", "text_hash"))
    kept = groups.groupBy("group", alone.alias("alone")).agg(F.min(order).alias("first")).select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    own = docs.withColumn("_text_hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash"))
    return own.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text_hash"]).select(*[F.col(f"`{c}`") for c in docs.columns])


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity 0.85 or more.

    `component_id` is the smallest document id of the group and `kept` tells
    whether the document is that one.
    """
    groups = duplicate_groups(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"), words=3, least=0.85)
    component = F.coalesce("component", "doc_id")
    return groups.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
