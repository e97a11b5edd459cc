"""Column -> Column helpers built only from Spark's own functions."""

from tickmill.functions.instants import (
    epoch_millis_to_timestamp,
    ingest_date_text,
    ingest_hour_text,
    iso_instant_text,
    parse_iso_instant,
    timestamp_to_epoch_millis,
)
from tickmill.functions.keys import dedupe_key, surrogate_key
from tickmill.functions.market import asset_class, calendar_fields, range_pct
from tickmill.functions.numbers import parse_number
from tickmill.functions.text import normalise_symbol, strip_space

__all__ = [
    "asset_class",
    "calendar_fields",
    "dedupe_key",
    "epoch_millis_to_timestamp",
    "ingest_date_text",
    "ingest_hour_text",
    "iso_instant_text",
    "normalise_symbol",
    "parse_iso_instant",
    "parse_number",
    "range_pct",
    "strip_space",
    "surrogate_key",
    "timestamp_to_epoch_millis",
]
