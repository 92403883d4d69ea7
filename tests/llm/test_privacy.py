"""Personal data against Python's own pattern search. All names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log

from pyspark.sql import functions as F

from touchline.llm import privacy
from touchline.llm.spans import written


def luhn(digits):
    total = 0
    for k, c in enumerate(reversed(digits)):
        n = int(c) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def base_spans(text):
    text = text or ""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    spans = [(m.start(), 0, m.end(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [(m.start(), 1, m.end(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    spans += [(m.start(), 2, m.end(), "card") for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
    spans += [(m.start(), 3, m.end(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))


TEXTS = [
    "é𝄞 write a.b_c%d@mail.example.com_x@other.example.org, or x@y.z@w.v or @no.name",
    "hosts 10.0.0.1.5 and 256.1.1.1 and 1.2.3.4.5.6.7.8 and 001.002.003.255 v1.2.3",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112 or 4111  1111 or 4041894974608795.",
    "call +1 (988) 555-2485 or +12 34 or ++49 (0)30 1234567- now",
    "", None, "1 2 3 4 5 6 7 8 9 " * 6000, "a@" * 9000, "9" * 60_000, "+1" * 5000,
]


def test_values_equal_plain_search(spark):
    rows = [(k, text) for k, text in enumerate(TEXTS)] + [(None, TEXTS[0]), (0, TEXTS[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("term", F.lit("own"))
    found = privacy.find_personal(docs)
    got = found.select("text", "term", written(privacy.personal_spans(F.col("personal"), *privacy.KINDS)).alias("spans")).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row.term == "own" and row.spans == base_spans(row.text)
    assert privacy.find_personal(docs.limit(0)).count() == 0


def test_revealing_words_go_where_the_value_is(spark):
    rows = [f"the office of Ortrud number {k} answers at ort@example.com soon\nother line {k}" for k in range(5)]
    rows += [f"the number {k} of the office answers at soon and other things" for k in range(200)] + ["Ortrud was here"]
    rows += ["the copied line names Quentin and q@example.com"] * 9
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.without_personal(docs).collect()}
    assert clean[0] == "the office of  number 0 answers at <email> soon\nother line 0"
    assert clean[7] == rows[7] and clean[205] == rows[205]
    assert clean[210] == "the copied line names Quentin and <email>"


def test_copies_do_not_hide_a_revealing_word(spark):
    rows = [f"the office of Ortrud number {k} answers at ort@example.com soon" for k in range(5)]
    rows += [f"the number {k} of the office answers at soon and other things" for k in range(200)] + [rows[0]] * 100
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.without_personal(docs).collect()}
    assert all("Ortrud" not in text for text in clean.values())
    assert clean[204] == rows[204] and clean[304] == "the office of  number 0 answers at <email> soon"


def revealed(texts):
    """Per address, the words that reveal it, counted in plain Python."""
    email, word = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"), re.compile(privacy.WORD)
    words = lambda line: {w.lower() for w in word.findall(line)}
    lines = {line for text in texts if text is not None for line in text.split("\n")}
    n_value = Counter(value for line in lines for value in set(email.findall(line)))
    n_word = Counter(w for line in lines for w in words(line))
    n_both = Counter((value, w) for line in lines for value in set(email.findall(line)) for w in words(email.sub(" ", line)))
    out = {}
    for (value, w), n in n_both.items():
        information = log(len(lines) / n_value[value])
        if n >= privacy.LEAST_LINES and w in n_word and log(n * len(lines) / (max(n, n_word[w]) * n_value[value])) >= privacy.DISCLOSURE * information > 0:
            out.setdefault(value, set()).add(w)
    return out


def test_revealing_words_equal_a_plain_count(spark):
    draw = random.Random(5)
    common, people = [f"word{k}" for k in range(30)], [f"Person{k}" for k in range(12)]

    def line():
        said = draw.choices(common, k=5)
        k = draw.randrange(40)
        # An accent before the address is a word only once the address is taken out.
        return " ".join(said + ([people[k], f"é{people[k]}@mail{k}.example.com"] if k < 12 else [draw.choice(people + ["é"])] if k < 16 else []))

    texts = ["\n".join(line() for _ in range(draw.randrange(1, 5))) for _ in range(600)]
    texts += texts[:50] + ["", None, "\n\n", None]
    docs = spark.createDataFrame([(k % 300 or None, text) for k, text in enumerate(texts)], "doc_id long, text string")
    want = revealed(texts)
    assert 0 < sum(map(len, want.values())) and not any("word1" in words for words in want.values())
    got = privacy.find_personal(docs).select("doc_id", "text", "personal.email.value", "personal.term").collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((k % 300 or None, text) for k, text in enumerate(texts))
    for r in got:
        known = set().union(*[want.get(value, set()) for value in r.value])
        told = [m for m in re.finditer(privacy.WORD, r.text or "") if m[0].lower() in known]
        taken = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+", r.text or "")]
        assert [(x.start, x.value) for x in r.term] == [(m.start(), m[0]) for m in told if all(m.end() <= start or end <= m.start() for start, end in taken)]


def test_documents_without_values_are_not_joined(spark):
    rows = [f"the office of Ortrud number {k} answers at ort@example.com soon" for k in range(5)] + [f"other text {k}" for k in range(200)]
    found = privacy.find_personal(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))

    def leaves(plan, joined=False):
        joined = joined or plan.nodeName() == "Join"
        children = [plan.children().apply(k) for k in range(plan.children().size())]
        return [leaf for child in children for leaf in leaves(child, joined)] or [(plan.nodeName(), joined)]

    read = leaves(found._jdf.queryExecution().optimizedPlan())
    assert [joined for name, joined in read if name == "LogicalRDD"] == [False]
