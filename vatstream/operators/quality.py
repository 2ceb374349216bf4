"""Data-quality reports over topic records and decoded readings.

They answer the questions an operator asks of a dirty feed: which messages are
unreadable, which fields are missing or mistyped, which arrived late, which
customer codes are spelled several ways, which scans were lost, which spectra are
short. Each is a narrow projection followed by one grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatstream.functions.decode import message_text, with_object
from vatstream.functions.time import local_to_utc, ntz_epoch_micros
from vatstream.schemas import POSITION_COLUMNS, PROCESS_KEYS, PROCESS_TEXT_KEYS, PROCESS_TIME_KEY


def quarantine(records: DataFrame, is_object: str = "is_object") -> DataFrame:
    """Records whose value is not a readable JSON object, with raw text and a reason.

    `records` carries the position columns, `value` and a boolean `is_object`
    column from a decoder. reason is "null" for a null value, else "unparsable".
    """
    bad = records.where(~F.col(is_object))
    return bad.select(
        *POSITION_COLUMNS,
        F.col("value").cast("string").alias("raw_text"),
        F.when(F.col("value").isNull(), F.lit("null")).otherwise(F.lit("unparsable")).alias("reason"),
    )


ABSENT, NULL, NAN, MISTYPED, FINE = 0, 1, 2, 3, 4
_INTEGRAL_OR_FLOAT = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def _field_code(value: Column, kind: Column, key_kind: Column) -> Column:
    """One code for a field from its variant value and its type's name.

    `key_kind` says what belongs there: text, number or either.
    """
    numeric = kind.isin(*_INTEGRAL_OR_FLOAT) | kind.startswith("DECIMAL")
    text = kind == F.lit("STRING")
    fits = F.when(key_kind == "text", text).when(key_kind == "either", text | numeric).otherwise(numeric)
    is_nan = F.when(kind == F.lit("DOUBLE"), F.isnan(F.try_variant_get(value, "$", "double")))
    return (
        F.when(value.isNull(), F.lit(ABSENT))
        .when(kind == F.lit("VOID"), F.lit(NULL))
        .when(F.coalesce(is_nan, F.lit(False)), F.lit(NAN))
        .when(~fits, F.lit(MISTYPED))
        .otherwise(F.lit(FINE))
    )


def _key_kind(key: str) -> str:
    if key in ("Cust", "Project_ID", PROCESS_TIME_KEY):
        return "text"
    return "either" if key in PROCESS_TEXT_KEYS else "number"


def field_profile(records: DataFrame, keys: list[str] = PROCESS_KEYS) -> DataFrame:
    """Per JSON key: messages without it, with JSON null, with the NaN token, mistyped.

    Each value is parsed once into a struct of variant fields, which keeps each
    field's JSON type: a missing key is SQL null, JSON null is a variant null, the
    NaN token is a DOUBLE NaN. Only messages that are JSON objects are counted.
    Numeric keys are mistyped when they hold anything but a number; Cust,
    Project_ID and Time stream when they hold anything but a string; BatchID when
    it holds neither. One expression turns every field into a small code; codes are
    counted per (key, code) with map-side partial counts, so the shuffle carries at
    most five rows per key per task.
    """
    schema = T.StructType([T.StructField(k, T.VariantType()) for k in keys])
    texts = records.select(*POSITION_COLUMNS, message_text("value").alias("_text"))
    staged = with_object(texts, "_text", schema, "_p").where(F.col("_p").isNotNull())
    kinds = F.array(*[F.lit(_key_kind(k)) for k in keys])
    typed = F.transform(F.array(*[F.col("_p")[k] for k in keys]),
                        lambda value: F.struct(value.alias("value"), F.schema_of_variant(value).alias("kind")))
    codes = F.transform(typed, lambda field, i: _field_code(field["value"], field["kind"], F.get(kinds, i)))
    codes = staged.select(*POSITION_COLUMNS, codes.alias("_codes")).distinct()  # redelivered copies have equal codes
    counted = codes.select(F.posexplode("_codes").alias("_i", "_code")).groupBy("_i", "_code").count()
    names = F.array(*[F.lit(k) for k in keys])
    per_field = counted.groupBy("_i").agg(
        *[F.coalesce(F.sum(F.when(F.col("_code") == F.lit(code), F.col("count"))), F.lit(0)).cast("long").alias(name)
          for code, name in ((ABSENT, "absent"), (NULL, "null_values"), (NAN, "nan_values"), (MISTYPED, "mistyped"))]
    )
    return per_field.select(
        F.element_at(names, F.col("_i") + 1).alias("field"), "absent", "null_values", "nan_values", "mistyped"
    )


def late_arrivals(decoded: DataFrame, lateness_seconds: float = 3600.0) -> DataFrame:
    """Messages whose broker time exceeds their reading time (UTC) by more than `lateness`.

    reading_time is the local Time_stream converted to UTC; delay_seconds is the
    difference in seconds. Rows without a reading time are skipped.
    """
    reading = local_to_utc("Time_stream")
    delay = (F.unix_micros("timestamp") - ntz_epoch_micros(reading)) / F.lit(1e6)
    staged = decoded.where(F.col("Time_stream").isNotNull()).select(
        *POSITION_COLUMNS, "Cust", "Project_ID", "BatchID",
        reading.alias("reading_time"), F.col("timestamp").alias("broker_time"),
        delay.cast("double").alias("delay_seconds"),
    )
    return staged.where(F.col("delay_seconds") > F.lit(float(lateness_seconds)))


def normalize_code(c: Column) -> Column:
    """Trim Unicode white space at both ends and upper-case."""
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.upper(trimmed)


def code_variants(decoded: DataFrame, column: str = "Cust") -> DataFrame:
    """Raw codes that share a normalised form with another raw code, with message counts.

    Messages are counted per raw code first (partial aggregation), so the window
    that compares spellings runs over distinct codes only, never over messages.
    """
    per_raw = decoded.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("messages"))
    norm = per_raw.withColumn("normalized", normalize_code(F.col(column)))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return (
        norm.withColumn("_n", spellings)
        .where(F.col("_n") > 1)
        .select("normalized", F.col(column).alias("variant"), "messages")
    )


def scan_coverage(decoded: DataFrame) -> DataFrame:
    """Per batch: messages, distinct scan numbers and their range, to spot lost messages."""
    return (
        decoded.where(F.col("BatchID").isNotNull())
        .groupBy("Cust", "Project_ID", "BatchID")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("Scan").alias("distinct_scans"),
            F.min("Scan").alias("first_scan"),
            F.max("Scan").alias("last_scan"),
        )
    )
