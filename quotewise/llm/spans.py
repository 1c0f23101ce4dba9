"""Places of pattern matches as array columns, from built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotewise.llm.common import bind

SPAN = "array<struct<start:int,end:int>>"


def find_spans(text: Column, pattern: Column | str, group: int = 0, min_length: int = 1) -> Column:
    """``start`` and ``end`` (exclusive, in code points) of the matches of ``pattern``, left to right.

    A match counts only if its ``group`` has at least ``min_length`` characters;
    a match that fails still uses up its text. ``pattern`` must not match the
    empty string.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    # The text is gap, match, gap, match, ..., gap: lengths give the places.
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"),
        F.regexp_extract_all(text, pattern, F.lit(group)).alias("part"),
    )

    def step(seen: Column, x: Column) -> Column:
        start = seen["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["found"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(F.length(x["part"]) >= min_length, F.concat(seen["spans"], span)).otherwise(seen["spans"])
        return F.struct(end.alias("at"), spans.cast(SPAN).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return bind(parts, lambda p: F.aggregate(p, begin, step, lambda seen: seen["spans"]))


def no_spans() -> Column:
    return F.array().cast(SPAN)
