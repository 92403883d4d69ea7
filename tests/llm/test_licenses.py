"""License notices against a plain search for their words."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from touchline.llm.licenses import NOTICES, license_matches, license_templates


def test_every_planted_notice_is_found(spark):
    rng = random.Random(4)
    names = [(name, text) for name, texts in NOTICES.items() for text in texts]
    filler = lambda: " ".join(rng.choice(["license", "the", "under", "of", "rights", "version", "word"]) for _ in range(rng.randrange(40)))
    rows = []
    for k in range(400):
        name, text = names[k % len(names)]
        rows.append((k, f"{filler()}\n{text.upper() if k % 2 else text} {filler()}", name))
    rows += [(900, filler() * 9, None), (901, "", None), (902, None, None), (903, "all rights", None), (904, "x " * 90_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    plain = lambda text: " ".join(re.findall(r"[0-9a-z]+", text.lower()))
    for r in docs.select("*", license_matches(F.col("text")).alias("found")).collect():
        named = {m.license for m in r.found}
        assert r.license is None or r.license in named, r
        for m in r.found:
            words = plain(r.text).split()[m.start : m.end]
            assert len(words) == m.end - m.start and m.contained >= 0.8
        if r.license is None:
            assert not named


def test_texts_without_their_opening_and_edited_headers_are_found(spark):
    rng = random.Random(5)
    rows = []
    for name, texts in license_templates().items():
        for text in texts:
            words = text.split()
            if len(words) > 100:
                edited = [rng.choice(["thing", "other"]) if k % 50 == 49 else word for k, word in enumerate(words)]
                rows += [(name, " ".join(["some", "words"] * 30 + own[len(own) // 20 :] + ["more"] * 30)) for own in (words, edited)]
    header = "# Frob is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as published by\n"
    header += "# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version."
    rows += [("gpl-2.0", header.format("", 2)), ("gpl-3.0", header.format("", 3)), ("lgpl-3.0", header.format("Lesser ", 3)), ("agpl-3.0", header.format("Affero ", 3))]
    rows += [("gpl-2.0", "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991")]
    docs = spark.createDataFrame(rows, "license string, text string")
    found = docs.select("license", license_matches(F.col("text"))["license"].alias("found")).collect()
    assert len(found) > 30
    for r in found:
        assert set(r.found) - {"all-rights-reserved"} == {r.license}, r
