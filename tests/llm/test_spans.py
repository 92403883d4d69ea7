"""Spans replaced in whole texts against plain slicing."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from touchline.llm.spans import replaced


def plain(text, spans):
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:] if spans else text


def test_overlapping_and_many_spans(spark):
    rng = random.Random(9)
    rows = []
    for size, count in [(0, 0), (1, 1), (50, 5), (1024, 3), (5000, 700), (200_000, 9000)]:
        text = "".join(rng.choices("ab é𝄞\n", k=size))
        spans = sorted((at, min(size, at + rng.choice([1, 4, 40])), rng.choice("xy")) for at in (rng.randrange(size) for _ in range(count)))
        rows.append((text, spans))
    rows += [("abc", [(0, 3, "x")]), ("abc", [(0, 2, "x"), (0, 1, "y"), (2, 3, "y")]), (None, [])]
    docs = spark.createDataFrame(rows, "text string, spans array<struct<start:int,end:int,kind:string>>")
    got = docs.select("text", "spans", replaced(F.col("text"), F.col("spans"), lambda kind: F.concat(F.lit("<"), kind, F.lit(">"))).alias("out"))
    for r in got.collect():
        assert r.out == plain(r.text, [tuple(s) for s in r.spans])
