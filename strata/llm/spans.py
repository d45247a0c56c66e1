"""Spans of text that match a pattern, as arrays built by Spark's own functions.

A span is ``struct<start, rank, end, kind, before, value>``: offsets in code
points with an exclusive end, the place of its kind among those sought together,
and the last two words before it.  Null texts have no spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start: int, rank: int, end: int, kind: string, before: string, value: string>"

#: Characters before a span in which its preceding words are sought.
CONTEXT = 80


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def find_spans(
    text: Column,
    pattern: str,
    kind: str,
    rank: int = 0,
    keep: Callable[[Column], Column] | None = None,
    when: Column | None = None,
) -> Column:
    """The leftmost non-overlapping matches of ``pattern``, less those that ``keep`` drops.

    ``when`` is a cheap condition without which a text can't match.
    """
    expression = F.lit(pattern)
    found = F.regexp_extract_all(text, expression, F.lit(0))
    # What lies between matches gives their offsets: one more gap than matches.
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), no_spans().alias("spans"))

    def add(state: Column, x: Column) -> Column:
        at = state["at"] + F.char_length(x["gap"])
        end = at + F.char_length(x["value"])
        words = F.regexp_extract(F.right(x["gap"], F.lit(CONTEXT)), r"(\S+\s+\S+)\s*$", 1)
        span = F.struct(
            at.alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            F.lower(words).alias("before"),
            x["value"].alias("value"),
        )
        after = F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))
        return F.when(x["value"].isNull(), state).otherwise(after)

    pairs = F.arrays_zip(gaps.alias("gap"), found.alias("value"))
    spans = F.aggregate(pairs, start, add, lambda state: state["spans"])
    if keep is not None:
        spans = F.filter(spans, lambda span: keep(span["value"]))
    possible = text.rlike(pattern) if when is None else when & text.rlike(pattern)
    return F.when(possible, spans).otherwise(no_spans())


def in_order(*spans: Column) -> Column:
    """Arrays of spans as one, by start and then by rank."""
    return F.array_sort(F.concat(*spans))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def listing(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping ones merge."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        parts = F.concat(state["parts"], F.array(gap, F.concat(F.lit("<"), span["kind"], F.lit(">"))))
        after = F.struct(span["end"].alias("at"), parts.alias("parts"))
        longer = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["parts"].alias("parts"))
        return F.when(span["start"] < state["at"], longer).otherwise(after)

    def finish(state: Column) -> Column:
        rest = F.substring(text, state["at"] + 1, F.char_length(text))
        return F.concat(F.array_join(state["parts"], ""), rest)

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, finish)).otherwise(text)
