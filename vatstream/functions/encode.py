"""Encoding readings as keyed JSON topic records.

Every column becomes a key of a flat JSON object under a chosen name: text as
strings, local times as "yyyy-MM-dd HH:mm:ss", numbers as JSON numbers, and null
(key kept) for null or NaN, which JSON cannot carry. Floats are widened to double
before encoding so the written number parses back to exactly the stored value.
The message key is the scan number as whole-number text, or null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatstream.schemas import LOCAL_TIME_FORMAT


def _json_value(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, T.TimestampNTZType):
        return F.substring(c.cast("string"), 1, 19)  # a format function would apply the session's zone
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, LOCAL_TIME_FORMAT)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        x = c.cast("double")
        return F.when(~F.isnan(x), x)
    return c


def encode_json(df: DataFrame, names: dict[str, str] | None = None) -> Column:
    """A JSON object of every column of `df`, keyed by `names[column]` (default: the column name)."""
    names = names or {}
    fields = [_json_value(df, c).alias(names.get(c, c)) for c in df.columns]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def scan_key(scan: Column) -> Column:
    """The scan number as whole-number text; null for a null or NaN scan."""
    x = scan.cast("double")
    return F.when(x.isNotNull() & ~F.isnan(x), x.cast("long").cast("string"))


def encode_messages(df: DataFrame, scan: str = "Scan", names: dict[str, str] | None = None) -> DataFrame:
    """Keyed JSON records (key, value as UTF-8 bytes) for every row of `df`."""
    return df.select(
        scan_key(F.col(scan)).cast("binary").alias("key"),
        encode_json(df, names).cast("binary").alias("value"),
    )
