"""Backoff scores against the same model in plain Python."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from touchline.llm import language_model
from touchline.llm.language_model import backoff_scores


@pytest.mark.parametrize("size", [3, 1 << 20])
def test_scores_equal_plain_counts(spark, monkeypatch, size):
    """The same in one block and partition as in many."""
    monkeypatch.setattr(language_model, "BLOCK_WORDS", size)
    monkeypatch.setattr(language_model, "PART_GRAMS", size)
    texts = {1: "the cat sat on the mat", 2: "The cat ran", 3: "on the mat the cat sat sat sat", 4: "unseen", 5: "", 6: None, 7: "a b " * 4000}
    rows = [*texts.items(), (None, "the cat")]
    got = {r.doc_id: r for r in backoff_scores(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    words = {k: (t or "").lower().split() for k, t in texts.items()}
    double = {k: Counter(zip(w, w[1:])) for k, w in words.items()}
    singles, doubles = sum(map(Counter, words.values()), Counter()), sum(double.values(), Counter())
    for k, own in words.items():
        total = 0.0
        for n, word in enumerate(own):
            pair = (own[n - 1], word)
            mine = double[k][pair] if n else 1
            alone = max(singles[word] - mine, 0.5) / sum(singles.values())
            others = doubles[pair] - mine if n else 0
            context = max(singles[own[n - 1]] - mine, others)
            total += math.log(others / context if others else (0.4 if n else 1.0) * alone)
        assert got[k].n_words == len(own)
        assert got[k].score == (pytest.approx(total / len(own)) if own else None)
    assert backoff_scores(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_of_one_id_text_ids_and_clashing_columns(spark):
    rows = [("x", "a b", 1), ("x", "a b", 2), ("y", "a c", 3), (None, "a b", 4), ("z", None, 5)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, n_words int").withColumn("block", F.lit("own"))
    got = {r.doc_id: (r.n_words, r.score) for r in backoff_scores(docs).collect()}
    # Each "x" row has the other as a witness for its pair: b follows one of two other a.
    x = (math.log(2 / 6) + math.log(1 / 2)) / 2
    y = (math.log(2 / 6) + math.log(0.4 * 0.5 / 6)) / 2
    assert got == {"x": (4, pytest.approx(x)), "y": (2, pytest.approx(y)), "z": (0, None), None: (0, None)}
