"""Apportionment against highest quotients one by one, and the laws of a mix."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from touchline.llm import mixture


def test_quotas_equal_highest_quotients(spark):
    rng = random.Random(3)
    rows = [("a", k, rng.choice([0.0, 1.5, 40.0, 40.0, 1000.0]) * rng.choice([1, 1, 3])) for k in range(30)]
    shards = spark.createDataFrame(rows, "source string, shard long, target double")
    for blocks in (0, 1, 7, 30, 500):
        want = Counter()
        for _ in range(blocks):
            best = max(rows, key=lambda r: (r[2] / (want[r[1]] + 0.5), -r[1]))
            want[best[1]] += 1
        got = {r.shard: r.quota for r in mixture.apportioned(shards, blocks).collect()}
        assert got == {r[1]: want[r[1]] for r in rows}


def test_targets_share_what_small_sources_leave(spark):
    sources = spark.createDataFrame([("a", 10, 1.0), ("b", 1000, 2.0), ("c", 500, 3.0), (None, 0, 1.0)], "source string, size long, weight double")
    got = {r.source: r.target for r in mixture.capped_targets(sources).collect()}
    assert got["a"] == 30 and got[None] == 0
    assert abs(got["b"] - 1480 * 2 / 5) < 1e-6 and abs(got["c"] - 1480 * 3 / 5) < 1e-6


def documents(spark):
    """Made-up documents: one source has a third of them, texts may be blank or missing, and rows repeat."""
    rng = random.Random(1)
    rows = []
    for k in range(300):
        text = "".join(f"w{rng.randrange(99)}" + rng.choice([" ", "\n", "  "]) for _ in range(rng.choice([0, 3, 100, 900])))
        rows.append((k, rng.choice(["hot", "hot", "x", "é", None]), text))
    rows += [(None, "x", None), (5, "x", "one two"), (5, "x", "one two"), (301, "tiny", "only three words")]
    return spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("own"))


def test_mix_keeps_its_limits(spark):
    docs = documents(spark)
    weights = mixture.cycling_weights(docs)
    assert {r.source: r.weight for r in weights.collect()} == {"hot": 1, "tiny": 2, "x": 3, "é": 1, None: 2}
    mixed = mixture.mix_sources(docs, weights, seed=4, block_words=16)
    taken = mixture.words_taken(F.col("mix"))
    rows = mixed.select("*", taken.alias("taken"), mixture.mixed_text(F.col("text"), F.col("mix")).alias("mixed")).collect()
    assert len(rows) == docs.count()
    sums, targets = Counter(), {}
    for r in rows:
        size = len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert r["size"] == "own" and r.mix["size"] == size and 0 <= r.taken <= 3 * size
        assert len((r.mixed or "").split()) == r.taken
        sums[r.source] += r.taken
        targets[r.source] = r.mix.target
    for source, target in targets.items():
        assert abs(sums[source] - target) <= max(16, 0.02 * target), source
    again = mixture.mix_sources(docs.repartition(7), weights, seed=4, block_words=16)
    key = lambda r: (r.doc_id or -1, r.source or "", r.text or "", str(r.mix))
    assert sorted(map(key, again.collect())) == sorted(map(key, rows))


def test_many_small_sources_get_their_share(spark):
    rng = random.Random(2)
    rows = [(k, f"host{k:03}", "word " * rng.randrange(5, 90)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixture.mix_sources(docs, mixture.cycling_weights(docs)).select("mix", mixture.words_taken(F.col("mix")).alias("taken")).collect()
    assert len(mixed) == 400
    for r in mixed:
        assert abs(r.taken - r.mix.target) <= max(1, 0.02 * r.mix.target)
    assert abs(sum(r.taken for r in mixed) - sum(r.mix["size"] for r in mixed)) <= 1


def test_empty_tables(spark):
    docs = documents(spark)
    assert mixture.mix_sources(docs.limit(0), mixture.cycling_weights(docs)).count() == 0
    blank = docs.withColumn("text", F.lit(None).cast("string"))
    assert mixture.mix_sources(blank, mixture.cycling_weights(docs)).where("size(mix.pieces) > 0").count() == 0


def test_the_struct_replaces_a_column_of_its_name(spark):
    docs = documents(spark).withColumn("mix", F.lit("own")).withColumn("taken", F.lit("own"))
    mixed = mixture.mix_sources(docs, mixture.cycling_weights(docs))
    assert sorted(mixed.columns) == sorted(docs.columns)
    assert mixed.where("mix.size >= 0 AND taken = 'own'").count() == docs.count()


def test_shards_are_small_in_documents_and_in_words(spark, monkeypatch):
    """Sources spread over many shards reach their targets too, whether their texts are many or long."""
    monkeypatch.setattr(mixture, "SHARD_DOCUMENTS", 20)
    monkeypatch.setattr(mixture, "SHARD_WORDS", 500)
    rows = [(k, "many", "word " * (k % 7)) for k in range(400)] + [(1000 + k, "long", "word " * 900) for k in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixture.mix_sources(docs, mixture.cycling_weights(docs), block_words=16)
    got = mixed.select("source", "mix", mixture.words_taken(F.col("mix")).alias("taken")).collect()
    assert len(got) == len(rows)
    for source in ("many", "long"):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].mix.target) <= 0.01 * own[0].mix.target
        assert all(r.taken <= 3 * r.mix["size"] for r in own)
