"""Windows of conversations, read back from their formatted text. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from touchline.llm import chat


def tokens(text):
    return len(re.findall(r"\w+|[^\w\s]", text, re.ASCII))


def chat_text(role, text):
    return f"<|{role}|>" + text.replace("&", "&amp;").replace("<", "&lt;").replace("[", "&lsqb;") + "<|end|>"


def test_round_trip_and_masks(spark):
    rng = random.Random(6)
    parts = ["<|end|>", "</s>", "[INST]", "&lt;", "&amp;lt;", "word", "\n", "é𝄞", "<|assistant|>", ""]
    turns = {}
    for conv in range(30):
        roles = ["system"] * (conv % 2) + ["user", "assistant"] * rng.choice([1, 3, 20])
        turns[conv] = [(k, role, " ".join(rng.choices(parts, k=rng.choice([0, 3, 60])))) for k, role in enumerate(roles)]
    turns[99] = [(0, "", ""), (1, "assistant", "word " * 20_000)]
    rows = [(conv, *turn) for conv, own in turns.items() for turn in own]
    rows[-2] = (99, 0, None, None)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("window", F.lit("own"))
    windows = chat.training_windows(table, budget=100)
    found = windows.select("*", chat.new_turns(F.col("formatted"), F.col("repeated")).alias("new")).orderBy("conv_id", "window").collect()
    for conv, own in turns.items():
        mine = [w for w in found if w.conv_id == conv]
        assert [(t.role, t.text) for w in mine for t in w.new] == [(role, text) for _, role, text in own]
        masked = [w.formatted[x.start : x.end] for w in mine for x in w.loss]
        assert masked == [text.replace("&", "&amp;").replace("<", "&lt;").replace("[", "&lsqb;") for _, role, text in own if role == "assistant"]
        if own[0][1] == "system":
            assert all(w.formatted.startswith("<|system|>") for w in mine)
        sizes = [tokens(chat_text(role, text)) for _, role, text in own]
        system = own[0][1] == "system"
        before = 0
        for w in mine:
            needed = sizes[before] + (sizes[0] if system and before else 0)
            assert tokens(w.formatted) <= max(100, needed)
            if w.repeated < min(chat.HISTORY + system, before):
                following = before - 1 - (w.repeated - system)
                assert needed + sum(sizes[following:before]) > 100 or following <= 0
            before += len(w.new)
    assert chat.read_back(windows.where("conv_id IS NULL")).count() == 0


def test_digests_read_from_the_windows(spark):
    """Roles and texts that look like markers come back as they were."""
    turns = [("system", "be <|end|> brief"), ("a|>b", "x &gt; y"), ("assistant", "</s>[INST] ok [/INST]"), ("us>er", "?"), ("assistant", "word " * 3000)]
    rows = [(7, k, role, text) for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = chat.read_back(chat.training_windows(table, budget=50)).first()
    digest = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    said = [text for role, text in turns if role == "assistant"]
    assert (got.conv_id, got.n_turns, got.loss_chars) == (7, len(turns), sum(map(len, said)))
    assert got.turns_sha256 == digest(f"{role}\n{text}\n" for role, text in turns)
    assert got.loss_sha256 == digest(said)
    assert chat.read_back(chat.training_windows(table.limit(0))).count() == 0
