"""Conversations as training windows of bounded length.

A window takes turns as long as it has at most `BUDGET` tokens altogether,
markers and repeated turns included; turns are never cut. Every window starts
with the conversation's system turn and repeats the last `HISTORY` turns before
it, or fewer where they leave no room for a new one. The loss mask covers the
text of assistant turns where they are new, so no target is learned twice.

A turn is written as `<|role|>text<|end|>`. Inside roles and texts `&`, `<` and
`[`, with which control strings begin, are written as `&amp;`, `&lt;` and
`&lsqb;`, and in roles `>` as `&gt;`, so no text can pose as a marker and every text can be read back.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.shipping import ship_to_workers

BUDGET = 1024
HISTORY = 2

END = "<|end|>"

#: What counts as a token.
TOKEN = r"\w+|[^\w\s]"

_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("[", "&lsqb;"))


def escaped(text: Column) -> Column:
    for plain, written in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescaped(text: Column) -> Column:
    for plain, written in reversed(_ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.replace(escaped(turn["role"]), F.lit(">"), F.lit("&gt;")), F.lit("|>"))


def _written(turn: Column) -> Column:
    return F.concat(_header(turn), escaped(turn["text"]), F.lit(END))


def _spans(tokens: list[int], system: int | None, budget: int) -> list[dict]:
    """Which turns each window holds, by place from 1, and which of them it repeats.

    `system` is the place of the system turn; windows after it hold it too,
    and their spans leave room for it.
    """
    before = [0, *accumulate(tokens)]
    rows, window, at = [], 0, 0
    system = len(tokens) if system is None else system - 1
    while at < len(tokens):
        room = budget - tokens[at] - (tokens[system] if system < at else 0)
        first = at
        while first > max(0, at - HISTORY) and (first - 1 == system or tokens[first - 1] <= room):
            first -= 1
            room -= tokens[first] if first != system else 0
        end = max(at + 1, bisect_right(before, before[at + 1] + room) - 1)
        rows += [{"window": window, "at": k + 1, "again": k < at} for k in range(first, end)]
        window, at = window + 1, end
    return rows


def _windows(tokens: Column, system: Column, budget: int) -> Column:
    ship_to_workers()
    kind = pa.list_(pa.struct([("window", pa.int64()), ("at", pa.int32()), ("again", pa.bool_())]))

    def run(tokens: pa.Array, system: pa.Array) -> pa.Array:
        return pa.array([_spans(own.as_py(), place.as_py(), budget) for own, place in zip(tokens, system)], type=kind)

    run.__annotations__ = {"tokens": pa.Array, "system": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "array<struct<window:bigint,at:int,again:boolean>>")(tokens, system)


def training_windows(turns: DataFrame, budget: int = BUDGET) -> DataFrame:
    """`conv_id`, `window`, `formatted`, `repeated` and `loss` for every window.

    `turns` has `conv_id`, `turn`, `role` and `text`. `repeated` counts the
    turns at the start of `formatted` that earlier windows hold as new;
    `loss` lists the ranges of `formatted` (code points, end exclusive) under
    the loss mask. Turns are ordered by `turn`, nulls first, ties by role and
    text; repeated rows are turns of their own. A null role or text is empty,
    and rows without a `conv_id` are one conversation. A turn that exceeds the
    budget, alone or with the system turn, has a window that is as long as
    these two need.
    """
    text, role = F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role")
    turns = turns.select("conv_id", "turn", role, text)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    system = F.first(F.when(F.col("role") == "system", F.struct("place", "role", "text")), ignorenulls=True).over(order)
    placed = turns.select("*", F.row_number().over(order).alias("place"))

    size = F.struct("place", F.regexp_count(_written(F.struct("role", "text")), F.lit(TOKEN)).alias("tokens"))
    sizes = placed.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.array_sort(F.collect_list(size)).alias("sizes"), F.min(F.when(F.col("role") == "system", F.col("place"))).alias("system")
    )
    held = sizes.select("_conv", F.inline(_windows(F.col("sizes.tokens"), F.col("system"), budget)))
    turn = F.struct("place", "role", "text", "again")
    spread = placed.select("*", system.alias("system")).join(held, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("at")))
    grouped = spread.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(turn)).alias("turns"), F.min_by("system", "place").alias("system"))
    missing = F.col("system").isNotNull() & ~F.exists("turns", lambda t: t["place"] == F.col("system.place"))
    retained = F.array(F.struct("system.place", "system.role", "system.text", F.lit(True).alias("again")))
    grouped = grouped.withColumn("turns", F.when(missing, F.concat(retained, F.col("turns"))).otherwise(F.col("turns")))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(_header(turn))
        end = start + F.length(escaped(turn["text"]))
        target = (turn["role"] == "assistant") & ~turn["again"]
        loss = F.when(target, F.concat(state["loss"], F.array(F.struct(start.alias("start"), end.alias("end"))))).otherwise(state["loss"])
        return F.struct((end + len(END)).alias("at"), loss.alias("loss"))

    return grouped.select(
        "conv_id",
        "window",
        F.array_join(F.transform("turns", _written), "").alias("formatted"),
        F.size(F.filter("turns", lambda t: t["again"])).alias("repeated"),
        F.aggregate("turns", begin, step, lambda state: state["loss"]).alias("loss"),
    )


def new_turns(formatted: Column, repeated: Column) -> Column:
    """Role and text of the turns that a window holds as new, read back from its formatted text."""
    written = F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")
    role = lambda t: unescaped(F.replace(F.regexp_extract(t, r"^<\|([^<]*?)\|>", 1), F.lit("&gt;"), F.lit(">")))
    text = lambda t: unescaped(F.regexp_replace(t, r"^<\|[^<]*?\|>", ""))
    return F.transform(F.slice(written, repeated + 1, F.greatest(F.size(written) - repeated, F.lit(0))), lambda t: F.struct(role(t).alias("role"), text(t).alias("text")))


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation: its turns, the text under the loss mask and the formatted length, from the windows alone."""
    turns = new_turns(F.col("formatted"), F.col("repeated"))
    loss = F.array_join(F.transform("loss", lambda x: unescaped(F.substring("formatted", x["start"] + 1, x["end"] - x["start"]))), "")
    parts = windows.select("conv_id", F.struct("window", turns.alias("turns"), loss.alias("loss")).alias("part"), F.length("formatted").alias("chars"))
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
    lines = F.transform(F.flatten("parts.turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    whole = whole.select("conv_id", lines.alias("lines"), F.array_join("parts.loss", "").alias("loss"), "formatted_chars")
    return whole.select(
        "conv_id",
        F.size("lines").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
