"""SimHash fingerprints and their groups against plain Python and a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from touchline.llm import components, simhash
from touchline.llm.simhash import linked_fingerprints, simhash_groups


def plain_simhash(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    value = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def brute_groups(prints):
    """For each fingerprint, the smallest position of one that it reaches over links."""
    values = np.array(prints, dtype=np.int64).view(np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= 4
    group = np.arange(len(values))
    while True:
        now = np.where(near, group, len(values)).min(axis=1)
        if (now == group).all():
            return group
        group = now


def made_up_texts():
    """Random words with edited copies and chains of them, ties, and texts that are short, blank or missing."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcDEFgéß ", k=5)) for _ in range(300)]
    texts = []
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.choice([2, 5, 60, 400]))
        for _ in range(rng.choice([1, 3, 8])):
            texts.append(rng.choice([" ", "\n\t"]).join(words))
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    return [*texts, "One two", " one\ttwo\n", "a b c d", "", " \n", None, None, "x" * 50_000, "word " * 50_000, "one two three four " * 20_000]


def test_groups_equal_all_pairs(spark):
    rows = [(3 * k, text) for k, text in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("own")).withColumn("component", F.lit(1))
    got = {r.doc_id: r for r in simhash_groups(docs).collect()}
    prints = [plain_simhash(text) for _, text in rows]
    assert [got[doc_id].fingerprint for doc_id, _ in rows] == prints
    assert [got[doc_id].component for doc_id, _ in rows] == [3 * int(k) for k in brute_groups(prints)]


def test_odd_ids(spark):
    rows = [("x2", "some words"), ("x1", "some words"), ("x1", "quite other ones"), (None, "some words"), (None, "alone here"), ("x3", None)]
    got = simhash_groups(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    want = [("x1", "x1"), ("x1", "x1"), ("x2", "x1"), ("x3", "x3"), (None, "x1"), (None, None)]
    assert sorted(map(repr, ((r.doc_id, r.component) for r in got))) == sorted(map(repr, want))
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("block", [simhash.BLOCK, 7])
def test_links_join_whatever_differs_in_four_bits(spark, monkeypatch, block):
    """Random fingerprints, and a dense group of them that meets at the same anchors."""
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(3)
    prints = {0, -1, 1 << 62, -(1 << 63)}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(12):
            prints.add(value - (1 << 63))
            for bit in rng.sample(range(64), rng.randrange(1, 7)):
                value ^= 1 << bit
    center = rng.getrandbits(63)
    prints |= {center ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(a)}
    prints = sorted(prints)
    links = linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    assert all(((link.one ^ link.other) % (1 << 64)).bit_count() <= 4 for link in links)
    place = {value: k for k, value in enumerate(prints)}
    group = list(range(len(prints)))

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for link in links:
        low, high = sorted((root(place[link.one]), root(place[link.other])))
        group[high] = low
    assert [root(k) for k in range(len(prints))] == brute_groups(prints).tolist()


def test_anchors_are_all_codewords_nearby():
    words = np.random.default_rng(1).integers(0, 1 << simhash.HALF, 500)
    found, counts = simhash.anchors(np.append(words, 0))
    near = np.repeat(np.append(words, 0), counts)
    assert (np.bitwise_count(near ^ found) <= 2).all()
    assert (simhash.anchors(found)[1] == 1).all()
    assert len(set(zip(near.tolist(), found.tolist()))) == len(found)


def test_tables_that_grow_are_not_broadcast(spark, capsys):
    """Joins on the way to the groups stay shuffled, however small the tables' files are."""
    prints = spark.createDataFrame([(k,) for k in range(50)], "fingerprint long")
    edges = spark.createDataFrame([(k + 1, k) for k in range(50)], "high long, low long")
    docs = prints.select(F.col("fingerprint").alias("doc_id"), F.lit("some words").alias("text"))
    capsys.readouterr()
    for table in (linked_fingerprints(prints), components._large_star(edges), components._small_star(edges), simhash_groups(docs)):
        table.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
