"""Benchmark passages against a plain search for every window."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from touchline.llm import contamination


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window=10):
    words = words_of(text)
    hit, named = set(), set()
    for item, passage in items:
        pattern = words_of(passage)
        size = min(window, len(pattern))
        windows = {tuple(pattern[k : k + size]) for k in range(len(pattern) - size + 1)} if size else set()
        for k in range(len(words) - size + 1):
            if tuple(words[k : k + size]) in windows:
                hit |= set(range(k, k + size))
                named.add(item)
    return len(words), sorted(hit), sorted(str(x) for x in named if x is not None)


def made_up_tables():
    """Random words with planted passages; items that are short, repeated, blank, missing or without an id."""
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcé1", k=rng.choice([1, 2, 3]))) for _ in range(60)]
    passage = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(k, passage(rng.choice([1, 2, 4, 10, 11, 30]))) for k in range(9, 30)]
    items += [(9, passage(12)), (40, "the the the the the the the the the the the"), (41, ""), (42, None), (None, passage(15)), (43, "...")]
    docs = [passage(rng.choice([0, 1, 5, 40])) for _ in range(40)]
    for k in range(60):
        own = rng.choice(items)[1] or ""
        docs.append(passage(rng.choice([0, 8])) + rng.choice([" ", "\n", "--"]) + own.upper() + ", " + passage(9))
    docs += [None, "", "the " * 5000, passage(40_000)]
    return list(enumerate(docs)), items


def check(spark, docs, items):
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("hits", F.lit("own"))
    found = contamination.find_passages(table, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["doc_id", "text", "hits", "passages"]
    rows = {r.doc_id: r.passages for r in found.collect()}
    for doc_id, text in docs:
        got = rows[doc_id]
        covered = [k for span in got.hits for k in range(span.start, span.end)]
        assert (got.n_words, covered, got["items"]) == brute(text, items)


def test_equals_plain_search(spark):
    check(spark, *made_up_tables())


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 300)
    docs, items = made_up_tables()
    check(spark, docs[30:90], items)


def test_clean_documents_stay(spark):
    passage = " ".join(f"w{k}" for k in range(12))
    docs = spark.createDataFrame([(1, "a " + passage), (2, passage[:-10]), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(5, passage)], "item_id long, text string")
    assert [r.doc_id for r in contamination.without_passages(docs, items).orderBy("doc_id").collect()] == [2, 3]
    assert contamination.without_passages(docs, items.limit(0)).count() == 3
    assert contamination.without_passages(docs.limit(0), items).count() == 0
