"""Key hashing and byte helpers shared by the snapshot and change paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampType

KEY_SEPARATOR = "|"


def key_text(col: Column, dtype=None) -> Column:
    """Text of one key value, the same whichever path produced the typed value.

    Integers print in decimal, dates as yyyy-MM-dd and strings as stored.
    Timestamps print with all six fraction digits so that both paths agree.
    """
    if isinstance(dtype, TimestampType):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def surrogate_key(schema: StructType, key_columns: Sequence[str]) -> Column:
    """Lower-case hex MD5 of the key values joined by ``|`` in key order.

    The values are formatted from their typed form, so a key decoded from a
    change message hashes like the same key read from a snapshot.  Null parts
    are skipped, as ``concat_ws`` does.  The text is not escaped, so joins and
    de-duplication always use the key columns themselves, never this hash.
    """
    types = {f.name: f.dataType for f in schema.fields}
    parts = [key_text(F.col(f"`{k}`"), types.get(k)) for k in key_columns]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def bytes_to_int(b: Column, start: int = 2, length: int = 4) -> Column:
    """Big-endian unsigned integer of ``length`` bytes starting at 1-based ``start``.

    Runs on the JVM: the bytes are turned to hex and read in base 16.
    """
    return F.conv(F.hex(F.substring(b, start, length)), 16, 10).cast("long")
