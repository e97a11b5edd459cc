"""Evaluate expensive per-row expressions exactly once.

Catalyst substitutes a projected expression into every filter and column
that uses it, so a filter on a field parsed from JSON would parse the text
again for the filter and once more per field, and would run before any
repartition. A generator is a boundary the optimizer does not push through:
emitting the parsed values as the single row of ``inline(array(struct(...)))``
makes everything downstream reference them as plain columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep: list[str], computed: list[Column]) -> DataFrame:
    """Columns ``keep`` plus ``computed`` (aliased), each computed value evaluated once per row."""
    return df.select(*[F.col(c) for c in keep], F.inline(F.array(F.struct(*computed))))


def is_object(text: Column) -> Column:
    """The text is one JSON object and nothing more (anything else, NULL included, is not).

    Spark's own scans stop where the first value ends and would accept whatever follows it. As the only item of an
    array, an object can be followed by nothing but a closing bracket. Only texts that hold one in such a place are
    read a second time, as the only value of an object, where a bracket is an error.
    """
    opens = text.rlike(r"^\s*\{")
    only_item = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    bracket_after = text.contains("]") & text.rlike(r"\}\s*\]")
    only_value = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1
    return F.coalesce(opens & only_item & (~bracket_after | only_value), F.lit(False))


def object_keys(text: Column) -> Column:
    """Top-level member names of text that is one JSON object and nothing more; NULL for any other text."""
    return F.when(is_object(text), F.json_object_keys(text))
