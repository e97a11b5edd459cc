"""Matches of patterns with their places in a text, by built-in functions, in time that grows with the text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Values that one array holds while running totals are built; longer arrays are handled in blocks.
BLOCK = 200
#: The type of ``matches``.
MATCHES = "array<struct<start:int,value:string,before:string,after:string>>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` needs it for each element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array the combination of all elements up to it; ``combine`` gets null before the first."""

    def scan(block: Column) -> Column:
        kept = F.slice(F.transform(block, lambda value: combine(F.lit(None), value)), 1, 0)  # empty, of the right type
        return F.aggregate(block, kept, lambda done, value: F.concat(done, F.array(combine(F.try_element_at(done, F.lit(-1)), value))))

    def carried(blocks: Column) -> Column:
        lasts = scan(F.transform(blocks, lambda block: F.try_element_at(block, F.lit(-1))))
        return let(
            lasts,
            lambda before: F.flatten(
                F.transform(blocks, lambda block, k: F.transform(block, lambda value: combine(F.get(before, k - 1), value)))
            ),
        )

    def in_blocks(all_: Column) -> Column:
        count = F.ceil(F.size(all_) / BLOCK).cast("int")
        cut = F.transform(F.sequence(F.lit(0), count - 1), lambda k: scan(F.slice(all_, k * BLOCK + 1, F.lit(BLOCK))))
        return F.when(F.size(all_) > BLOCK, let(cut, carried)).otherwise(scan(all_))

    return let(values, in_blocks)


def total(done: Column, value: Column) -> Column:
    """For ``running``: sums."""
    return F.coalesce(done, F.lit(0)) + value


def matches(text: Column, pattern: str, context: int = 0) -> Column:
    """All leftmost, non-overlapping matches: array of (start, value, before, after), places in code points.

    ``before`` and ``after`` hold up to ``context`` characters next to the match, up to neighbouring matches.
    Null where the text has no match.
    """

    def placed(parts: Column) -> Column:
        gaps, found = parts["gaps"], parts["found"]
        steps = F.transform(found, lambda value, k: F.char_length(F.get(gaps, k)) + F.char_length(value))

        def match(ends: Column) -> Column:
            return F.transform(
                found,
                lambda value, k: F.struct(
                    (F.get(ends, k) - F.char_length(value)).alias("start"),
                    value.alias("value"),
                    F.right(F.get(gaps, k), F.lit(context)).alias("before"),
                    F.left(F.get(gaps, k + 1), F.lit(context)).alias("after"),
                ),
            )

        return let(running(steps, total), match)

    parts = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    return F.when(text.rlike(pattern), let(parts, placed))
