"""Decoding topic records into typed readings.

A record's value is UTF-8 JSON. Decoding never drops a row: a value that is null,
not valid UTF-8, not JSON or not a JSON object yields null fields, and a single
mistyped field yields null for that field only.

Process readings (40 keys) decode with Spark's `from_json` against the declared
schema, in the JVM. Raman spectra (2,205 keys) decode in an Arrow-batched UDF:
a 2,205-field struct makes Spark generate very large projection code, which costs
far more than the parse itself, while one `json.loads` per message and a list of
2,200 doubles per row travels cheaply through Arrow.

Typing rules shared by both decoders:
- text fields take a JSON string as is; a JSON number becomes its text (7 -> "7");
- double fields take JSON numbers and the bare NaN / Infinity tokens; a quoted
  value, boolean, object or array is mistyped and gives null;
- 64-bit integer fields take JSON integers only; 7.0 or "7" give null;
- local times are text in yyyy-MM-dd HH:mm:ss; anything else gives null.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatstream.schemas import (
    CHANNEL_KEYS,
    LOCAL_TIME_FORMAT,
    PROCESS_FIELDS,
    PROCESS_TEXT_KEYS,
    PROCESS_TIME_KEY,
    process_json_schema,
)

JSON_OPTIONS = {
    "timestampNTZFormat": LOCAL_TIME_FORMAT,
    "allowSingleQuotes": "false",
    "mode": "PERMISSIVE",
}


def message_text(value: Column | str = "value") -> Column:
    """The value bytes as text; null when the value is null or not valid UTF-8."""
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    return F.when(F.is_valid_utf8(text), text)


_END = "end of value"


def with_object(df: DataFrame, text: str, schema: T.StructType, name: str) -> DataFrame:
    """Add the JSON object that a text column holds, null if the text isn't exactly one object.

    The text is parsed as the first of two array elements; the second one tells its length. Text
    behind the object, further objects and values of other kinds then show, which a direct parse
    would let pass. The result comes out of `explode`, which Spark doesn't merge with later
    steps, so a text is parsed once however many fields and filters use it.
    """
    elements = T.ArrayType(T.StructType([*schema.fields, T.StructField(_END, T.IntegerType())]))
    ended = F.format_string(f',{{"{_END}":%d}}]', F.length(text))
    parsed = F.from_json(F.concat(F.lit("["), F.col(text), ended), elements, JSON_OPTIONS)
    columns = [F.col(f"`{c}`") for c in df.columns]
    found = F.col("_parsed.found")
    one = (F.size(found) == 2) & (F.get(found, F.lit(1))[_END] == F.col("_parsed.length"))
    return (df.select(*columns, F.explode(F.array(F.struct(parsed.alias("found"), F.length(text).alias("length")))).alias(
                "_parsed"))
            .select(*columns, F.when(one, F.get(found, F.lit(0))).alias(name)))


def _quoted_pattern(key: str) -> str:
    # Java regex: the key literally, then a colon and an opening quote.
    return '"\\Q' + key + '\\E"\\s*:\\s*"'


def _strict_double(parsed_value: Column, text: Column, key: str) -> Column:
    """Spark reads the quoted strings "NaN" and "Infinity" into doubles; treat them as mistyped.

    The check runs only for NaN or infinite values, so ordinary rows pay nothing.
    """
    # Null-safe, so the regex below runs only for NaN or infinite values (a null
    # comparison would force the AND to evaluate its right side).
    special = F.coalesce(F.isnan(parsed_value) | (F.abs(parsed_value) == F.lit(float("inf"))), F.lit(False))
    quoted = text.rlike(_quoted_pattern(key))
    return F.when(special & quoted, F.lit(None).cast("double")).otherwise(parsed_value)


def process_columns(parsed: Column, text: Column, fields: list[tuple[str, str]] = PROCESS_FIELDS) -> list[Column]:
    """Reading columns under their stored names from a parsed process message."""
    cols = []
    for key, name in fields:
        v = parsed[key]
        if key not in PROCESS_TEXT_KEYS and key != PROCESS_TIME_KEY:
            v = _strict_double(v, text, key)
        cols.append(v.alias(name))
    return cols


def decode_process(df, value: str = "value", keep: list[str] | None = None, flag: str | None = None,
                   columns: list[str] | None = None):
    """Decode process records: `keep` columns, then the typed reading columns.

    `columns` narrows the output to some of the 40 stored names (all by default).
    With `flag`, a boolean column of that name says whether the value was a readable
    JSON object (false for null, non-UTF-8, non-JSON or non-object values).
    """
    keep = keep if keep is not None else []
    fields = PROCESS_FIELDS if columns is None else [(k, n) for k, n in PROCESS_FIELDS if n in set(columns)]
    keys = {k for k, _ in fields}  # fields that a job doesn't use aren't converted
    schema = T.StructType([f for f in process_json_schema().fields if f.name in keys])
    parsed = with_object(df.select(*keep, message_text(value).alias("_text")), "_text", schema, "_p")
    extra = [F.col("_p").isNotNull().alias(flag)] if flag else []
    return parsed.select(*keep, *process_columns(F.col("_p"), F.col("_text"), fields), *extra)


# --- Raman spectra -----------------------------------------------------------------

SPECTRUM_STRUCT = T.StructType(
    [
        T.StructField("is_object", T.BooleanType()),
        T.StructField("time_text", T.StringType()),
        T.StructField("Cust", T.StringType()),
        T.StructField("Project_ID", T.StringType()),
        T.StructField("BatchID", T.LongType()),
        T.StructField("Scan", T.LongType()),
        T.StructField("channels", T.ArrayType(T.DoubleType())),
        T.StructField("channels_present", T.IntegerType()),
    ]
)

SPECTRUM_ARROW = pa.struct([
    ("is_object", pa.bool_()), ("time_text", pa.string()), ("Cust", pa.string()), ("Project_ID", pa.string()),
    ("BatchID", pa.int64()), ("Scan", pa.int64()), ("channels", pa.list_(pa.float64())),
    ("channels_present", pa.int32()),
])

MESSAGES_AT_ONCE = 64

_INT64_MIN, _INT64_MAX = -(2**63), 2**63 - 1


def _as_text(x):
    if x is None or isinstance(x, str):
        return x
    return json.dumps(x, separators=(",", ":"), allow_nan=True)


def _as_long(x):
    if type(x) is int and _INT64_MIN <= x <= _INT64_MAX:
        return x
    return None


def _as_double(x):
    if type(x) is float:
        return x
    if type(x) is int:
        try:
            return float(x)
        except OverflowError:
            return math.inf if x > 0 else -math.inf
    return None


def _json_object(raw: bytes | None) -> dict | None:
    if raw is None:
        return None
    try:
        text = bytes(raw).decode("utf-8")
        try:
            obj = json.loads(text)
        except ValueError:
            # Python reads integers of thousands of digits only as floats.
            obj = json.loads(text, parse_int=lambda digits: int(digits) if len(digits) < 20 else float(digits))
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def decode_spectrum_value(raw: bytes | None, keys: list[str]) -> dict | None:
    """Decode one Raman message into the fields of `SPECTRUM_STRUCT` (channels in `keys` order)."""
    obj = _json_object(raw)
    if obj is None:
        return {"is_object": False, "time_text": None, "Cust": None, "Project_ID": None,
                "BatchID": None, "Scan": None, "channels": None, "channels_present": None}
    t = obj.get("Time stream")
    values = [obj.get(k, None) for k in keys]
    present = sum(1 for k in keys if k in obj)
    return {
        "is_object": True,
        "time_text": t if isinstance(t, str) else None,
        "Cust": _as_text(obj.get("Cust")),
        "Project_ID": _as_text(obj.get("Project_ID")),
        "BatchID": _as_long(obj.get("BatchID")),
        "Scan": _as_long(obj.get("Scan")),
        "channels": [_as_double(v) for v in values],
        "channels_present": present,
    }


def message_slices(columns: Iterator[pa.Array]) -> Iterator[list[bytes | None]]:
    """The messages of a column, a few at a time.

    Spark hands over thousands at once. Decoded, each is thousands of Python numbers, so a worker
    that turns every slice into Arrow data before the next needs no more memory for a large topic.
    """
    for column in columns:
        for start in range(0, len(column), MESSAGES_AT_ONCE):
            yield column.slice(start, MESSAGES_AT_ONCE).to_pylist()


def spectrum_decoder(keys: list[str] | None = None):
    """An Arrow UDF: value bytes -> struct of decoded identity, channel array and key count.

    `keys` selects and orders the channel keys (all 2,200 by default, "2400" first).
    """
    channel_keys = list(CHANNEL_KEYS if keys is None else keys)

    @F.arrow_udf(SPECTRUM_STRUCT)
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in message_slices(columns):
            yield pa.array([decode_spectrum_value(v, channel_keys) for v in values], SPECTRUM_ARROW)

    return decode


@F.pandas_udf(T.IntegerType())
def count_channels(values: pd.Series) -> pd.Series:
    """How many of the 2,200 channel keys a Raman message has; null if it isn't a JSON object."""
    keys = set(CHANNEL_KEYS)
    objects = map(_json_object, values)
    return pd.Series([None if o is None else len(keys & o.keys()) for o in objects], dtype="Int32")


def local_time(text: Column) -> Column:
    """Strictly parse yyyy-MM-dd HH:mm:ss local text into timestamp_ntz; otherwise null."""
    strict = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    return F.when(strict, text.try_cast("timestamp_ntz"))


def decode_spectrum(df, value: str = "value", keep: list[str] | None = None, keys: list[str] | None = None,
                    flag: str | None = None, present: str | None = None):
    """Decode Raman records into `keep`, Time_stream, Cust, Project_ID, BatchID, Scan, channels.

    Element i of `channels` is key `keys[i]` ("2400" - i by default); a missing,
    null or mistyped value is a null element and NaN stays NaN. A value that is not
    a readable JSON object gives null identity fields and a null array.
    """
    keep = keep if keep is not None else []
    d = df.select(*keep, spectrum_decoder(keys)(F.col(value)).alias("_d"))
    extra = []
    if flag:
        extra.append(F.col("_d.is_object").alias(flag))
    if present:
        extra.append(F.col("_d.channels_present").alias(present))
    return d.select(
        *keep,
        local_time(F.col("_d.time_text")).alias("Time_stream"),
        F.col("_d.Cust").alias("Cust"),
        F.col("_d.Project_ID").alias("Project_ID"),
        F.col("_d.BatchID").alias("BatchID"),
        F.col("_d.Scan").alias("Scan"),
        F.col("_d.channels").alias("channels"),
        *extra,
    )


def zero_fill_spectrum(df, n_channels: int = len(CHANNEL_KEYS)):
    """Null BatchID and Scan become 0; null or NaN channel values become 0.0.

    A null channel array becomes n zeros. Infinities stay; text and time columns
    are unchanged.
    """
    filled = F.when(
        F.col("channels").isNull(), F.array_repeat(F.lit(0.0), n_channels)
    ).otherwise(F.transform("channels", lambda x: F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0))))
    return df.withColumns({
        "BatchID": F.coalesce(F.col("BatchID"), F.lit(0).cast("long")),
        "Scan": F.coalesce(F.col("Scan"), F.lit(0).cast("long")),
        "channels": filled,
    })

