"""Likeness of fingerprints against the similarity of the full sets."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from touchline.llm.fingerprints import fingerprint, likeness


def runs(text):
    words = text.split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}


def test_likeness_is_close_to_similarity(spark):
    rng = random.Random(8)
    rows = []
    for k in range(200):
        words = [str(rng.random()) for _ in range(rng.choice([25, 40, 900]))]
        kept = rng.randrange(len(words) + 1)
        rows.append((k, " ".join(words), " ".join(words[:kept] + [str(rng.random()) for _ in words[kept:]])))
    pairs = spark.createDataFrame(rows, "id int, one string, other string")
    got = {r.id: r.near for r in pairs.select("id", likeness(fingerprint(F.col("one")), fingerprint(F.col("other"))).alias("near")).collect()}
    errors = [got[k] - len(runs(a) & runs(b)) / len(runs(a) | runs(b)) for k, a, b in rows]
    assert abs(sum(errors)) / len(errors) < 0.02
    assert sorted(map(abs, errors))[190] < 0.12


def test_equal_and_blank_texts(spark):
    texts = ["one two three", "one two three", "one  two\nthree", "", " \t", None, "word " * 40_000]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string").select("k", fingerprint(F.col("text")).alias("f")).orderBy("k").collect()
    found = [r.f for r in rows]
    assert found[0] == found[1] == found[2] and len(found[0]) == 128
    assert found[3:6] == ["", "", ""] and len(found[6]) == 128
    near = spark.range(1).select(likeness(F.lit(""), F.lit("")), likeness(F.lit(""), F.lit(found[0])), likeness(F.lit(found[0]), F.lit(found[0]))).first()
    assert tuple(near) == (1.0, 0.0, 1.0)
