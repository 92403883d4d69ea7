"""Spans of regular-expression matches in whole texts, with SQL functions only.

Positions are code points from 0, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,value:string>>"

#: Lengths summed at once when a position is looked up.
_STEP = 256

#: Code points of a text's parts, from which passages are taken.
_PART = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda total, n: total + n)


def matches(text: Column, pattern: str, keep: Callable[[Column], Column]) -> Column:
    """Leftmost, non-overlapping matches of `pattern` whose text passes `keep`, in order.

    The text between matches gives the lengths from which positions are
    summed, in steps, so that a long text with many matches stays cheap. A
    null text has none.
    """

    def located(found: Column) -> Column:
        through = F.transform(F.split(text, pattern, -1), lambda gap, k: F.length(gap) + F.coalesce(F.length(F.get(found, k)), F.lit(0)))

        def place(lengths: Column) -> Column:
            steps = F.sequence(F.lit(0), F.floor(F.size(lengths) / _STEP).cast("int"))
            sums = F.transform(steps, lambda k: _total(F.slice(lengths, k * _STEP + 1, _STEP)))

            def spans(step_sums: Column) -> Column:
                def span(k: Column) -> Column:
                    step = F.floor(k / _STEP).cast("int")
                    end = _total(F.slice(step_sums, F.lit(1), step)) + _total(F.slice(lengths, step * _STEP + 1, k % _STEP + 1))
                    value = F.get(found, k)
                    return F.struct((end - F.length(value)).alias("start"), end.alias("end"), value.alias("value"))

                kept = F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda k: keep(F.get(found, k)))
                return F.transform(kept, span)

            return let(sums, spans)

        return F.when(F.exists(found, keep), let(through, place)).otherwise(F.array().cast(SPANS))

    return F.coalesce(let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located), F.array().cast(SPANS))


def in_order(kinds: dict[str, Column]) -> Column:
    """The spans of all kinds as structs of `start`, `place` (of the kind), `end` and `kind`, sorted in that order."""

    def named(place: int, kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda x: F.struct(x["start"], F.lit(place).alias("place"), x["end"], F.lit(kind).alias("kind")))

    own = [named(place, kind, spans) for place, (kind, spans) in enumerate(kinds.items())]
    return F.array_sort(F.concat(*own))


def written(spans: Column) -> Column:
    """`kind:start:end` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def overlaps(spans: Column, other: Column) -> Column:
    """Whether a span shares a character with any of `spans`."""
    return F.exists(spans, lambda x: (x["start"] < other["end"]) & (other["start"] < x["end"]))


def replaced(text: Column, spans: Column, mark: Callable[[Column], Column]) -> Column:
    """The text with each span, or run of overlapping spans, replaced by the mark of its first kind. `spans` are sorted.

    The text is cut into parts once, and what lies between two spans is taken
    from the parts it touches, so a text with many spans costs little more
    than its length.
    """

    def rebuilt(own: Column) -> Column:
        parts, ends, step_ends = own["parts"], own["ends"], own["step_ends"]

        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / _PART).cast("int")
            touched = F.slice(parts, first + 1, F.floor(end / _PART).cast("int") - first + 1)
            return F.substring(F.array_join(touched, ""), start - first * _PART + 1, end - start)

        def reached(k: Column) -> Column:
            """Where the spans before number `k` end."""
            step = F.floor(k / _STEP).cast("int")
            return F.greatest(F.lit(0), F.array_max(F.slice(step_ends, F.lit(1), step)), F.array_max(F.slice(ends, step * _STEP + 1, k % _STEP)))

        def piece(span: Column, k: Column) -> Column:
            return let(reached(k), lambda at: F.when(span["start"] >= at, F.concat(between(at, span["start"]), mark(span["kind"]))).otherwise(""))

        rest = let(reached(F.size(ends)), lambda at: between(at, F.length(text)))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    ends = F.transform(spans, lambda x: x["end"])
    steps = F.sequence(F.lit(0), F.floor(F.size(spans) / _STEP).cast("int"))
    own = F.struct(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PART}}}"), F.lit(0)).alias("parts"),
        ends.alias("ends"),
        F.transform(steps, lambda k: F.array_max(F.slice(ends, k * _STEP + 1, _STEP))).alias("step_ends"),
    )
    return F.when(F.size(spans) > 0, let(own, rebuilt)).otherwise(text)
