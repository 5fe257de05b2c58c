"""Decoders for the change connector's temporal encodings, as Spark column expressions.

All of them stay inside whole-stage code generation; none needs Python.
Wall-clock encodings (``Timestamp``, ``MicroTimestamp``) carry the source
database's local time and are shifted from ``zone`` to UTC.  ``MicroTime`` is
a time of day with no zone and ``ZonedTimestamp`` names its own zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SOURCE_ZONE = "Asia/Seoul"

# Logical type names the connector writes into field schemas (``connect.name``).
DATE = "io.debezium.time.Date"
MICRO_TIME = "io.debezium.time.MicroTime"
TIMESTAMP = "io.debezium.time.Timestamp"
MICRO_TIMESTAMP = "io.debezium.time.MicroTimestamp"
ZONED_TIMESTAMP = "io.debezium.time.ZonedTimestamp"


def decode_date(days: Column) -> Column:
    """Days since 1970-01-01 to a date."""
    return F.date_from_unix_date(days.cast("int"))


def decode_micro_time(micros: Column) -> Column:
    """Microseconds after midnight to a timestamp on 1970-01-01, with no zone shift."""
    return F.timestamp_micros(micros.cast("long"))


def decode_timestamp(millis: Column, zone: str = DEFAULT_SOURCE_ZONE) -> Column:
    """Wall-clock milliseconds in ``zone`` to the UTC instant."""
    return F.to_utc_timestamp(F.timestamp_millis(millis.cast("long")), zone)


def decode_micro_timestamp(micros: Column, zone: str = DEFAULT_SOURCE_ZONE) -> Column:
    """Wall-clock microseconds in ``zone`` to the UTC instant."""
    return F.to_utc_timestamp(F.timestamp_micros(micros.cast("long")), zone)


def decode_zoned_timestamp(text: Column) -> Column:
    """ISO-8601 text with a zone to its instant; unparseable text gives null."""
    return text.try_cast("timestamp")


def event_time(ts_ms: Column) -> Column:
    """Epoch milliseconds to an instant, keeping the milliseconds."""
    return F.timestamp_millis(ts_ms.cast("long"))


def decode_logical(value: Column, logical: str | None, zone: str = DEFAULT_SOURCE_ZONE) -> Column | None:
    """Decode ``value`` by its logical type name; None when the name is not temporal."""
    if logical == DATE:
        return decode_date(value)
    if logical == MICRO_TIME:
        return decode_micro_time(value)
    if logical == TIMESTAMP:
        return decode_timestamp(value, zone)
    if logical == MICRO_TIMESTAMP:
        return decode_micro_timestamp(value, zone)
    if logical == ZONED_TIMESTAMP:
        return decode_zoned_timestamp(value)
    return None
