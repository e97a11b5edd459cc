"""Deterministic keys.

The surrogate key is built as SQL text so that the same definition serves a
DataFrame column and a published catalog view.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_PART = "<null>"


def surrogate_key_sql(*names: str, timestamps: tuple[str, ...] = ()) -> str:
    """SQL for the lower-case hex MD5 of the named columns joined by ``-``.

    A NULL part is the text ``<null>``; columns named in ``timestamps`` are
    written as UTC ``yyyy-MM-dd HH:mm:ss+00``.
    """
    parts = []
    for n in names:
        text = (
            f"concat(date_format(`{n}`, 'yyyy-MM-dd HH:mm:ss'), '+00')" if n in timestamps else f"CAST(`{n}` AS STRING)"
        )
        parts.append(f"coalesce({text}, '{NULL_PART}')")
    return f"md5(concat_ws('-', {', '.join(parts)}))"


def surrogate_key(*names: str, timestamps: tuple[str, ...] = ()) -> Column:
    """Deterministic key over named columns; equal inputs always give equal keys.

    Because the key is a pure function of the natural key, a dimension key
    can be recomputed anywhere without a lookup.
    """
    return F.expr(surrogate_key_sql(*names, timestamps=timestamps))


def surrogate_key_value(*parts: str | None) -> str:
    """The surrogate key of literal text parts, equal to what ``surrogate_key`` computes for them."""
    text = "-".join(NULL_PART if p is None else str(p) for p in parts)
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def dedupe_key(*cols: Column | str) -> Column:
    """Colon-joined key text; a NULL part is written as ``None`` and still takes part."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("None")) for c in cols]
    return F.concat_ws(":", *parts)
