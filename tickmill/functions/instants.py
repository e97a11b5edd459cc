"""UTC instants as text and as epoch milliseconds.

All functions assume the session time zone is UTC (see ``tickmill.session.prepare``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of timestamp_millis that stay inside years 1..9999.
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999


def iso_instant_text(ts: Column) -> Column:
    """ISO-8601 UTC text ``yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00``.

    The fraction is written only when the microsecond is not zero, as
    Python's ``datetime.isoformat`` does.
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(
        ts.isNotNull(),
        F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00")),
    )


def ingest_date_text(ts: Column) -> Column:
    """UTC day as ``yyyy-MM-dd``."""
    return F.date_format(ts, "yyyy-MM-dd")


def ingest_hour_text(ts: Column) -> Column:
    """UTC hour as two digits."""
    return F.date_format(ts, "HH")


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 text with an offset, with or without fractional seconds; NULL if unreadable.

    Digits beyond microseconds are cut off.
    """
    text = F.when(F.length(text) > 32, F.regexp_replace(text, r"(\.\d{6})\d+", "$1")).otherwise(text)
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))


def epoch_millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; NULL when NULL or out of range."""
    return F.when(ms.between(_MIN_MS, _MAX_MS), F.timestamp_millis(ms))


def timestamp_to_epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds, microseconds truncated toward the past."""
    return F.floor(F.unix_micros(ts) / F.lit(1000)).cast("bigint")
