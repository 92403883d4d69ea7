"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import near_duplicates
from touchline.llm.components import connected_components
from touchline.llm.near_duplicates import duplicate_groups, keep_one_each


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1)))


def brute_groups(rows, size, least):
    """The smallest row number reachable over links, for each row."""
    sets = [shingle_set(text, size) for _, text in rows]
    group = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(len(rows)):
                if sets[a] and sets[b] and group[b] > group[a]:
                    common = len(sets[a] & sets[b])
                    if common >= least * (len(sets[a]) + len(sets[b]) - common):
                        group[b], changed = group[a], True
    return group


def made_up_rows():
    """Random words with copies, chains of edited copies, ties, and texts that are short, blank or missing."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgéß", k=5)) for _ in range(400)]
    rows, texts = [], []
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([3, 8, 40, 150]))
        for _ in range(rng.choice([1, 2, 6])):
            texts.append(" ".join(words))
            if len(words) > 10:
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    texts += ["One two", "one\ttwo", "", "  \n", None, None, "x" * 50_000, "word " * 30_000, "word " * 30_001]
    rng.shuffle(texts)
    rows = [(k * 3, text) for k, text in enumerate(texts)]
    return rows


@pytest.mark.parametrize(("size", "least"), [(3, 0.85), (5, 0.8)])
def test_groups_equal_all_pairs(spark, size, least):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component", F.lit("other")).withColumn("node", F.lit(1))
    got = {r.doc_id: r for r in duplicate_groups(docs, size, least).collect()}
    group = brute_groups(rows, size, least)
    assert len(got) == len(rows)
    for (doc_id, text), first in zip(rows, group):
        found = shingle_set(text, size)
        assert got[doc_id].n_shingles == len(found)
        assert got[doc_id].component == (rows[first][0] if found else None)


def test_keeps_one_of_each_group(spark):
    long = " ".join(f"w{k}" for k in range(60))
    rows = [(4, long, "a"), (2, long + " end", "b"), (2, long + " end", "b"), (None, long, None), (None, "alone here", "c"), (7, None, "d"), (8, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    kept = keep_one_each(docs)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.component) for r in kept.collect()} == {(2, "b"), (None, "c"), (7, "d"), (8, "d")}
    assert kept.count() == 4
    assert keep_one_each(docs.limit(0)).count() == 0


def test_components_of_long_paths(spark):
    path = [(k, k + 1) for k in range(0, 40)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(41)}, 100: 100, 101: 100}


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 100])
def test_close_groups_that_no_hub_joins(spark, monkeypatch, block):
    """Chains of edits around one text, most of them too far from each other and from any one hub to be linked."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(8)
    first = [f"w{k}" for k in range(60)]
    rows = []
    for k in range(120):
        words = list(first)
        for _ in range(1 + k % 3):
            words[rng.randrange(60)] = f"new{rng.randrange(30)}"
        rows.append((k, " ".join(words)))
    got = {r.doc_id: r.component for r in duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    groups = brute_groups(rows, 5, 0.8)
    assert [got[k] for k, _ in rows] == groups
    assert len(set(groups)) > 2


def test_links_join_groups_without_naming_all_pairs():
    rng = np.random.default_rng(4)
    sets = [np.unique(np.append(np.arange(40), rng.integers(40, 60, 6))) for _ in range(50)] + [np.arange(100, 140)]
    starts = np.append(0, np.cumsum([len(s) for s in sets]))[:-1]
    alike = np.zeros((51, near_duplicates.BINS), dtype=np.uint8)
    links = near_duplicates.joining_links(np.append(np.arange(50) // 2, 99), alike, np.concatenate(sets), starts, 0.8)
    assert len(links) == 24
    assert near_duplicates.joining_links(np.zeros(51), alike, np.concatenate(sets), starts, 0.8) == []


def test_different_texts_under_one_id_and_text_ids(spark):
    one, other = " ".join(f"a{k}" for k in range(30)), " ".join(f"b{k}" for k in range(30))
    rows = [("x1", one), ("x1", other), ("x2", one + " end"), ("x3", other), ("x1", "")]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    assert sorted(map(tuple, keep_one_each(docs).collect())) == sorted([("x1", one), ("x1", other), ("x1", "")])
