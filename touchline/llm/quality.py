"""Rejecting poor and abusive documents by hierarchical empirical Bayes.

A document's own evidence is a log-likelihood ratio, rejected over kept,
summed over the telling features it shows. Those are words, word beginnings,
runs of punctuation and signs of shouting or repetition that are clearly more
frequent in labelled documents to be rejected. Showing none of them speaks for
a document, as much as it does in the labelled ones. (Words typical of good
documents are left out: a long text holds hundreds of them, and together they
would outweigh any insult.)

The evidence is weighed against what is known of the place a document comes
from. The share of rejected documents of every host, and of every path on it,
is estimated from the evidence of all their documents by grouped sums and
shrunk: a path towards its host, a host towards the whole corpus, the more
the fewer documents it has. How strongly is itself estimated from how much
hosts and paths differ.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.shipping import ship_to_workers
from touchline.llm.tables import stored
from touchline.llm.words import byte_classes, hashed_words, in_parts, mix, shingles, text_bytes

#: Labelled documents, chosen by a hash of their id, from which features are weighed.
SAMPLE_DOCUMENTS = 20_000

#: Likelihood-ratio statistic that a feature needs, about one chance in 20 million.
LEAST_EVIDENCE = 30.0

#: Log-likelihood ratio that a feature needs: over fifty times as frequent in rejected documents.
LEAST_RATIO = 4.0

#: Bytes of a word's beginning that are features of their own.
BEGINNINGS = (4, 5)

#: Words (letters, digits and everything beyond ASCII) and runs of punctuation.
_CLASSES = byte_classes(bytes(range(33)) + b"\x7f")
_CLASSES[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = 2

_SHOUTING, _REPEATING = np.uint64(1), np.uint64(2)


def features(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text number and feature hash; with `known` (sorted), only of those features."""
    found = hashed_words(texts, _CLASSES)
    counts = np.diff(found.first)
    owner = np.repeat(np.arange(len(texts)), counts)
    owners, hashes = [owner], [found.hashes]
    length = found.ends - found.starts
    for size in BEGINNINGS:
        long = np.flatnonzero(length > size)
        beginning = np.full(len(long), size, dtype=np.uint64)
        for k in range(size):
            beginning = beginning * np.uint64(257) + found.data[found.starts[long] + k]
        owners.append(owner[long])
        hashes.append(mix(beginning))
    data, offsets = text_bytes(texts)
    capitals = np.append(0, np.cumsum((data >= 65) & (data <= 90)))[offsets]
    repeats = np.append(0, np.cumsum(np.append(False, found.hashes[1:] == found.hashes[:-1])[: len(found.hashes)]))[found.first]
    for sign, often in ((_SHOUTING, 2 * np.diff(capitals) > np.diff(offsets)), (_REPEATING, 4 * np.diff(repeats) > counts)):
        owners.append(np.flatnonzero(often))
        hashes.append(np.full(int(often.sum()), sign))
    if known is not None:
        told = [np.flatnonzero(_among(known, own)) for own in hashes]
        owners, hashes = ([own[at] for own, at in zip(x, told)] for x in (owners, hashes))
    owner, feature = np.concatenate(owners), np.concatenate(hashes)
    _, first = np.unique(mix(feature) ^ mix(owner), return_index=True)
    return owner[first], feature[first]


def _among(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes are known; a table of their first bits spares most of them the search."""
    first_bits = np.uint64(44)
    likely = np.zeros(1 << 20, dtype=bool)
    likely[known >> first_bits] = True
    found = likely[hashes >> first_bits]
    if len(known):
        places = np.flatnonzero(found)
        at = np.minimum(np.searchsorted(known, hashes[places]), len(known) - 1)
        found[places] = known[at] == hashes[places]
    return found


def _copy_key(text: Column) -> Column:
    """The smallest hash of three words in a row, which near copies mostly share."""

    def run(texts: pa.Array) -> pa.Array:
        keys = []
        for part in in_parts(texts):
            found = hashed_words(part)
            runs = (shingles(found.hashes[found.of(k)], 3) for k in range(len(part)))
            keys += [int(own[0].view(np.int64)) if len(own) else 0 for own in runs]
        return pa.array(keys, type=pa.int64())

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "bigint")(text)


def _counted(batches):
    """Documents of each class that show each feature, for one batch after another."""
    for batch in batches:
        at = 0
        for part in in_parts(batch["text"]):
            rejected = batch["rejected"].slice(at, len(part)).to_numpy(zero_copy_only=False).astype(np.int64)
            at += len(part)
            owner, feature = features(part)
            names, place = np.unique(feature, return_inverse=True)
            bad = np.bincount(place, weights=rejected[owner], minlength=len(names)).astype(np.int64)
            shown = np.bincount(place, minlength=len(names)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(bad), pa.array(shown - bad)], names=["feature", "bad", "good"])


class Weights(NamedTuple):
    """Telling features with their log-likelihood ratios, the ratio of showing none, and the share to be rejected."""

    features: np.ndarray
    ratios: np.ndarray
    none: float
    share: float


def feature_weights(docs: DataFrame, labels: DataFrame) -> Weights:
    """What the labelled documents tell about features.

    `labels` has `doc_id`, `quality` and `toxic`; a document is to be rejected
    when any of its labels says poor quality or toxic. Rows without an id or
    without both labels are ignored. Without labels of both classes no feature
    has a weight.
    """
    ship_to_workers()
    rejected = F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("rejected")
    labelled = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(rejected).where("rejected IS NOT NULL")
    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    # The sample has a fixed size: at most SAMPLE_DOCUMENTS ids.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "rejected")
    # Near copies of one text count once, or the words they share would seem telling.
    one_each = texts.where("text IS NOT NULL").groupBy(_copy_key(F.col("text"))).agg(
        F.min_by(F.struct("text", "rejected"), F.struct(F.xxhash64("text"), "rejected")).alias("one")
    )
    texts = stored(one_each.select("one.*"), "labelled")
    sizes = {r.rejected: r["count"] for r in texts.groupBy("rejected").count().collect()}
    bad, good = sizes.get(True, 0), sizes.get(False, 0)
    overall = (bad + 0.5) / (bad + good + 10)  # one in twenty where nothing is known
    if not bad or not good:
        return Weights(np.zeros(0, dtype=np.uint64), np.zeros(0), 0.0, overall)
    shown = texts.mapInArrow(_counted, "feature bigint, bad bigint, good bigint").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    share = (F.col("bad") + F.col("good")) / (bad + good)
    part = lambda n, of: F.when(n > 0, n * F.log(n / (of * share))).otherwise(0.0)
    statistic = 2 * (part(F.col("bad"), bad) + part(F.col("good"), good) + part(bad - F.col("bad"), bad * (1 - share) / share) + part(good - F.col("good"), good * (1 - share) / share))
    weight = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    best = shown.select("feature", weight.alias("weight"), statistic.alias("statistic")).where((F.col("statistic") >= LEAST_EVIDENCE) & (F.col("weight") >= LEAST_RATIO))
    # Few words of a sample of fixed size are that telling.
    rows = best.collect()
    found = Weights(np.array([r.feature for r in rows], dtype=np.int64).view(np.uint64), np.array([r.weight for r in rows]), 0.0, overall)
    plain = texts.where(evidence(F.col("text"), found) == 0).groupBy("rejected").count().collect()
    none = {r.rejected: r["count"] for r in plain}
    return found._replace(none=math.log((none.get(True, 0) + 0.5) / (bad + 1)) - math.log((none.get(False, 0) + 0.5) / (good + 1)))


def evidence(text: Column, weights: Weights) -> Column:
    """Log-likelihood ratio, rejected over kept, of each whole text. Null and empty texts show no feature."""
    ship_to_workers()
    order = np.argsort(weights.features)
    known, value, none = weights.features[order], weights.ratios[order], weights.none

    def run(texts: pa.Array) -> pa.Array:
        sums = []
        for part in in_parts(texts):
            owner, feature = features(part, known)
            total = np.bincount(owner, weights=value[np.searchsorted(known, feature)] if len(known) else None, minlength=len(part))
            sums.append(np.where(total > 0, total, none))
        return pa.array(np.concatenate(sums) if sums else np.zeros(0))

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "double")(text)


def _odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _strength(places: DataFrame, towards: Column) -> float:
    """Documents that the prior counts for, from how far places differ beyond chance (method of moments)."""
    share, n = F.col("rejected") / F.col("documents"), F.col("documents")
    row = places.where("documents > 1").agg(
        F.sum(n * (share - towards) ** 2).alias("spread"), F.sum(towards * (1 - towards)).alias("chance"), F.sum(n * towards * (1 - towards)).alias("scale")
    ).first()
    beyond = (row.spread or 0.0) - (row.chance or 0.0)
    return min(1e6, max(1.0, row.scale / beyond - 1)) if beyond > 0 else 1e6


def place_shares(judged: DataFrame, overall: float) -> DataFrame:
    """The shrunk share of rejected documents per `host` and `path`, from `host`, `path` and `evidence`.

    `overall` is the share expected before any document was seen. Returns `host`, `path` and `share`. Null hosts and paths are places of their own.
    """
    chance = _chance(_odds(F.lit(overall)) + F.col("evidence"))
    paths = judged.groupBy("host", "path").agg(F.sum(chance).alias("rejected"), F.count(F.lit(1)).alias("documents"))
    paths = stored(paths, "paths")
    hosts = paths.groupBy("host").agg(F.sum("rejected").alias("rejected"), F.sum("documents").alias("documents"))
    rejected, documents = hosts.agg(F.sum("rejected"), F.sum("documents")).first()
    everywhere = F.lit(((rejected or 0) + overall) / ((documents or 0) + 1))
    weight = _strength(hosts, everywhere)
    hosts = hosts.select(F.col("host").alias("_host"), ((F.col("rejected") + weight * everywhere) / (F.col("documents") + weight)).alias("host_share"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).drop("_host")
    weight = _strength(paths, F.col("host_share"))
    share = (F.col("rejected") + weight * F.col("host_share")) / (F.col("documents") + weight)
    # Stored, so that Spark knows how small the table is and need not move the documents to join it.
    return stored(paths.select("host", "path", share.alias("share")), "shares")


def with_chance(judged: DataFrame, shares: DataFrame) -> DataFrame:
    """`judged` with `chance`, the posterior probability that a document is to be rejected."""
    places = shares.toDF("_host", "_path", "_share")
    same = F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path"))
    chance = _chance(_odds(F.col("_share")) + F.col("evidence"))
    return judged.join(places, same).withColumn("chance", chance).drop("_host", "_path", "_share")


def good_documents(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """The documents that are more likely good than not, unchanged.

    Null and empty texts show nothing against them and are judged by their
    place alone. Rows are judged one by one, repeated or not.
    """
    weights = feature_weights(docs, labels)
    places = [F.col(host).alias("host"), F.col(path).alias("path")]
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    shares = place_shares(docs.select(*places, evidence(F.col("text"), weights).alias("evidence")), weights.share)
    judged = docs.select(own, *places, evidence(F.col("text"), weights).alias("evidence"))
    return with_chance(judged, shares).where("chance < 0.5").select("_row.*")


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evidence, posterior probability of being rejected and verdict for every document.

    The source of a document is its host and the language its path there.
    """
    folder = tables_dir.rstrip("/")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    weights = feature_weights(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    judged = docs.select("doc_id", F.col("source").alias("host"), F.col("lang").alias("path"), evidence(F.col("text"), weights).alias("evidence"))
    judged = stored(judged, "judged")
    return with_chance(judged, place_shares(judged, weights.share)).withColumn("kept", F.col("chance") < 0.5)
