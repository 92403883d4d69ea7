"""Mixing sources to target weights by Sainte-Laguë apportionment.

Each source is dealt over shards of bounded size by a hash of its documents,
and the words of the mix are apportioned to the shards by highest quotients: a
shard with target v that holds q words has the claim v / (q + 1/2) to the next
one. That is the same as rounding v / d for a common divisor d, which a few
aggregations find. A shard's quota then takes all its words as often as it
fits, and what is left of it from a seeded choice of blocks once more, the
last of them in part, so that sources of a few words get their share as
exactly as large ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from touchline.llm.spans import let
from touchline.llm.tables import stored
from touchline.operators.ordinals import with_ordinal

#: Words that are chosen together.
BLOCK_WORDS = 128

#: Documents and words of a source, on average, that are laid out in one row of blocks by one task.
SHARD_DOCUMENTS = 2_000
SHARD_WORDS = 2_000_000

#: How often a word may occur in the mix.
MOST_COPIES = 3

#: A prime above any shard's number of blocks: its multiples visit all blocks in a scattered order.
_STRIDE = (1 << 31) - 1

_GRID = 32


def word_count(text: Column) -> Column:
    """Words `[^\\x20\\x09-\\x0D]+` of a text; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("bigint")


def capped_targets(sources: DataFrame) -> DataFrame:
    """`sources` (`source`, `size`, `weight`) with `target`, each source's share of the mix in words.

    The mix is as large as all sources together. Shares follow the weights,
    but stop at three times the source's size; what is left over is shared by
    weight among the others until none is above its limit.
    """
    limit = MOST_COPIES * F.col("size")
    total, weights = sources.agg(F.sum("size"), F.sum("weight")).first()
    level = (total or 0) / (weights or 1)
    while True:
        full = limit <= level * F.col("weight")
        used, free = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if not free:
            break
        following = (total - (used or 0)) / free
        if following <= level * (1 + 1e-12):
            break
        level = following
    return sources.withColumn("target", F.least(limit.cast("double"), level * F.col("weight")))


def apportioned(shards: DataFrame, words: int) -> DataFrame:
    """`shards` with `quota`: `words` dealt out by highest quotients of `target`, ties by source and shard."""
    n, total = shards.agg(F.count(F.lit(1)), F.sum("target")).first()
    if not total or not words:
        return shards.withColumn("quota", F.lit(0).cast("bigint"))
    seats = lambda divisor: F.floor(F.col("target") / divisor + 0.5)
    low, high = total / (words + n / 2 + 1), 2 * total + 1  # seats(low) >= words >= seats(high) = 0
    given = 0
    while given < words and high / low > 1 + 1e-12:
        steps = [low * (high / low) ** (k / _GRID) for k in range(_GRID + 1)]
        sums = shards.agg(*[F.sum(seats(d)).alias(f"s{k}") for k, d in enumerate(steps)]).first()
        at = next((k for k in range(1, _GRID + 1) if sums[k] <= words), _GRID)
        low, high, given = steps[at - 1], steps[at], sums[at]
    dealt = shards.withColumn("quota", seats(high))
    if given == words:
        return dealt
    claim = (F.col("target") / (F.col("quota") + 0.5)).desc()
    last = dealt.orderBy(claim, "source", "shard").limit(int(words - given)).select(F.col("source").alias("_source"), F.col("shard").alias("_shard"))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard"))
    more = F.when(F.col("_shard").isNotNull(), 1).otherwise(0)
    return dealt.join(last, same, "left").withColumn("quota", F.col("quota") + more).drop("_source", "_shard")


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS, name: str = "mix") -> DataFrame:
    """Every document with the pieces of it that the mix takes, in a struct column `name`.

    `docs` has `doc_id`, `source` and `text`; `weights` has one row per
    `source` (null is a source too) with a positive `weight`. The struct,
    which takes the place of any column of its name, holds
    `size`, the words of the text; `source_size` and `target` of its source;
    and `pieces`, word ranges (end exclusive) with the number of `copies`
    taken, at most three. Documents without words take part with no pieces.
    The choice depends on the rows and the seed only, not on their order;
    rows that are equal throughout are interchangeable. A source without a
    weight and an empty table give no rows.
    """
    identity = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.select("*", F.struct(identity.alias("identity"), word_count(F.col("text")).alias("size")).alias("_mix"))
    sizes = stored(sized.select("source", "_mix.identity", "_mix.size"), "sizes")

    totals = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("documents"))
    named = weights.select(F.col("source").alias("_source"), "weight")
    totals = stored(totals.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "sources")
    shards_of = F.ceil(F.greatest(F.col("documents") / SHARD_DOCUMENTS, F.col("size") / SHARD_WORDS))
    sources = stored(capped_targets(totals).withColumn("shards", shards_of), "targets")

    lookup = sources.select(F.col("source").alias("_source"), F.struct(F.col("size").alias("source_size"), "target", "shards").alias("_of"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    shard = F.pmod("identity", "_of.shards")
    shards = sizes.join(lookup, same).groupBy("source", shard.alias("shard")).agg(
        F.sum("size").alias("size"), F.first("_of").alias("_of")
    )
    share = F.when(F.col("size") > 0, F.col("_of.target") * F.col("size") / F.col("_of.source_size")).otherwise(0.0)
    shards = stored(shards.select("source", "shard", "size", share.alias("target")), "shards")
    total = sources.agg(F.sum("target")).first()[0] or 0
    quotas = apportioned(shards, round(total)).select(
        F.col("source").alias("_source"),
        F.col("shard").alias("_shard"),
        F.struct("size", F.least("quota", MOST_COPIES * F.col("size")).alias("quota")).alias("_quota"),
    )

    placed = sized.join(lookup, same).drop("_source").withColumn("_at", F.pmod("_mix.identity", "_of.shards"))
    before = Window.partitionBy("source", "_at").orderBy("_mix.identity", "doc_id", "_mix.size").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("_start", F.coalesce(F.sum("_mix.size").over(before), F.lit(0)))
    chosen = placed.join(quotas, same & (F.col("_at") == F.col("_shard")))
    mix = F.struct("_mix.size", "_of.source_size", "_of.target", _pieces(seed, block_words).alias("pieces"))
    return chosen.select(*[F.col(f"`{c}`") for c in docs.columns if c != name], mix.alias(name))


def _pieces(seed: int, block_words: int) -> Column:
    """The parts of a document that its shard's quota takes.

    The words left over after whole copies come from the blocks in a scattered
    order, each from its first word on. Only the shard's last block may be
    short, so the words before a block in that order follow from its rank.
    """
    start, size, whole, quota = F.col("_start"), F.col("_mix.size"), F.col("_quota.size"), F.col("_quota.quota")
    blocks = F.ceil(whole / block_words)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source", "_at"), blocks)
    rank = lambda block: F.pmod(block * F.lit(_STRIDE) + offset, blocks)
    copies, left = F.floor(quota / whole), F.pmod(quota, whole)
    missing = blocks * block_words - whole

    def part(first: Column, last: Column, taken: Column) -> Column:
        return F.struct(
            F.greatest(first - start, F.lit(0)).cast("bigint").alias("start"),
            F.least(last - start, size).cast("bigint").alias("end"),
            taken.cast("bigint").alias("copies"),
        )

    def parts(block: Column) -> Column:
        before = rank(block) * block_words - F.when(rank(blocks - 1) < rank(block), missing).otherwise(0)
        first, last = block * block_words, F.least((block + 1) * block_words, whole)
        cut = first + F.greatest(F.least(left - before, last - first), F.lit(0))
        return F.array(part(first, cut, copies + 1), part(cut, last, copies))

    touched = F.sequence(F.floor(start / block_words), F.floor((start + size - 1) / block_words))
    pieces = F.filter(F.flatten(F.transform(touched, parts)), lambda x: (x["copies"] > 0) & (x["start"] < x["end"]))
    return F.when(size > 0, pieces).otherwise(F.array().cast("array<struct<start:bigint,end:bigint,copies:bigint>>"))


def words_taken(mix: Column) -> Column:
    """Words of a document in the mix, repeats counted."""
    return F.aggregate(mix["pieces"], F.lit(0).cast("bigint"), lambda n, x: n + (x["end"] - x["start"]) * x["copies"])


def mixed_text(text: Column, mix: Column) -> Column:
    """The text that the mix takes: each piece as often as it is taken, with its own white space, a line per copy."""
    every = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"), F.lit(0))

    def joined(words: Column) -> Column:
        def copies(piece: Column) -> Column:
            length = (piece["end"] - piece["start"]).cast("int")
            cut = F.array_join(F.slice(words, piece["start"].cast("int") + 1, length), "")
            return F.array_repeat(cut, piece["copies"].cast("int"))

        return F.array_join(F.flatten(F.transform(mix["pieces"], copies)), "\n")

    return let(every, joined)


def cycling_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in code point order, null last."""
    ordered = with_ordinal(docs.select("source").distinct(), order=[F.col("source").asc_nulls_last()])
    return ordered.select("source", (F.col("ordinal") % 3 + 1).alias("weight"))


def run_source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all documents takes from each, with sources weighing 1, 2, 3 in turn."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet").select("doc_id", "source", "text")
    mixed = mix_sources(docs, cycling_weights(docs))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", words_taken(F.col("mix")).alias("taken"))
