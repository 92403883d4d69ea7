"""Rearranged texts against a cut unit by unit, and read back. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from touchline.llm.infilling import fill_in_middle, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def rearranged(doc_id, text, seed=42):
    """Units, form, prefix and middle length, and output, by plain Python."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, whether, how = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    units = UNIT.findall(text)
    low, high = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or whether % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if how % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts():
    rng = random.Random(12)
    parts = ["word", " ", "\n\n", "\t", "é", "𝄞𝄞", " ", "\x1c", "<", "<S", ">", "M>", "."]
    texts = ["".join(rng.choices(parts, k=rng.choice([1, 3, 40]))) for _ in range(300)]
    return [*texts, None, "", " ", " \n ", "a <S> b", "<P>", "word " * 200_000, "x" * 500_000, " " * 100_000]


def test_output_equals_plain_python_and_reads_back(spark):
    rows = [(k, text) for k, text in enumerate(made_up_texts())]
    rows += [rows[3], (3, "another text"), (None, "without an id"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("form", F.lit("own")).withColumn("cut", F.lit(1))
    got = fill_in_middle(docs).withColumn("again", restored(F.col("output"), F.col("form"))).collect()
    assert all(r.again == r.text for r in got)
    want = sorted(repr((doc_id, *rearranged(doc_id, text or ""))) for doc_id, text in rows)
    assert sorted(repr((r.doc_id, r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output)) for r in got) == want
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_shares_and_seed(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("one two three four").alias("text"))
    counts = {r.form: r["count"] for r in fill_in_middle(docs, rearranged=30, suffix_first=50).groupBy("form").count().collect()}
    assert abs(counts["plain"] - 1400) < 100 and abs(counts["spm"] - 300) < 80
    one, other = (fill_in_middle(docs, seed=seed).select(F.sum(F.xxhash64("output") % 1000)).first()[0] for seed in (1, 2))
    assert one != other
    assert fill_in_middle(docs.limit(0)).count() == 0
