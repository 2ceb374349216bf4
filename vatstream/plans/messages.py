"""Jobs over recorded topic records: dedupe, decode, quarantine, replay and quality reports.

Each reads the `process_messages` and/or `spectrum_messages` envelope tables from
a base folder. Redelivered copies share a position; jobs that decode do so before
dropping copies, so the shuffle moves compact typed rows rather than raw JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatstream.functions import decode
from vatstream.operators import quality
from vatstream.schemas import (
    BAND_HIGH,
    CHANNEL_KEYS,
    N_BAND,
    N_CHANNELS,
    POSITION_COLUMNS,
    channel_index,
)
from vatstream.session import new_work_dir, read_table
from vatstream.sources import topics


def _process_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "process_messages")


def _spectrum_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "spectrum_messages")


def decoded_process(records: DataFrame, keep: list[str] | None = None, flag: str | None = None,
                    columns: list[str] | None = None) -> DataFrame:
    """Decoded process readings, one row per topic position.

    Only the requested `columns` are decoded and carried through the deduplicating
    shuffle (all 40 by default).
    """
    keep = POSITION_COLUMNS + (keep or [])
    return topics.dedupe_positions(decode.decode_process(records, keep=keep, flag=flag, columns=columns))


def decoded_spectra(records: DataFrame, keys: list[str] | None = None, flag: str | None = None) -> DataFrame:
    """Decoded spectra, one row per topic position; only the decoded columns are shuffled."""
    return topics.dedupe_positions(decode.decode_spectrum(records, keep=POSITION_COLUMNS, keys=keys, flag=flag))


def dedupe_messages(spark: SparkSession, base: str) -> DataFrame:
    """Process topic records with redelivered copies removed, columns unchanged."""
    return topics.dedupe_positions(_process_records(spark, base))


def decode_process_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every process message decoded into the 40 typed, canonically named columns."""
    return decoded_process(_process_records(spark, base))


def decode_spectrum_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every Raman message decoded into identity columns and a 2,200-value channel array."""
    return decoded_spectra(_spectrum_records(spark, base))


def zero_fill_spectra(spark: SparkSession, base: str) -> DataFrame:
    """Decoded spectra with null/NaN numeric fields replaced by zero."""
    return decode.zero_fill_spectrum(decode_spectrum_messages(spark, base), N_CHANNELS)


def slice_band(spark: SparkSession, base: str) -> DataFrame:
    """The 250-channel band 1300..1051 of each zero-filled spectrum.

    Only the band's keys are decoded; channels outside it play no part, and a
    spectrum whose value is unreadable becomes a band of zeros, as zero-filling
    the full array and slicing it would give.
    """
    band_keys = CHANNEL_KEYS[channel_index(BAND_HIGH):channel_index(BAND_HIGH) + N_BAND]
    d = decode.zero_fill_spectrum(decoded_spectra(_spectrum_records(spark, base), keys=band_keys), N_BAND)
    return d.select(*POSITION_COLUMNS, F.col("channels").alias("band"))


def malformed_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages of both topics whose value is not a readable JSON object, with raw text."""
    frames = []
    for records in (_process_records(spark, base), _spectrum_records(spark, base)):
        staged = topics.dedupe_positions(records.select(*POSITION_COLUMNS, "value"))
        texts = staged.withColumn("_text", decode.message_text("value"))
        parsed = decode.with_object(texts, "_text", T.StructType([T.StructField("Cust", T.StringType())]), "_p")
        flagged = parsed.withColumn("is_object", F.col("_p").isNotNull())
        frames.append(quality.quarantine(flagged))
    return frames[0].unionByName(frames[1])


def quarantine_malformed_messages(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the unreadable messages of both topics to a quarantine table, apart from
    scored rows, and return that table.

    `out` defaults to a fresh folder under the checkpoint root; an existing `out`
    is never written over.
    """
    target = out or new_work_dir(spark, "quarantine")
    malformed_messages(spark, base).write.parquet(target)
    return spark.read.parquet(target)


def topic_replay(spark: SparkSession, base: str) -> DataFrame:
    """Both topics from the earliest offset: each message's key and value as text."""
    return topics.replay_text(_process_records(spark, base)).unionByName(
        topics.replay_text(_spectrum_records(spark, base))
    )


def partition_end_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Where each partition of each topic ends, and how many distinct messages it holds."""
    return topics.partition_end_offsets(_process_records(spark, base), _spectrum_records(spark, base))


def late_arrival_report(spark: SparkSession, base: str, lateness_seconds: float = 3600.0) -> DataFrame:
    """Process messages that reached the broker more than `lateness` after their reading."""
    decoded = decoded_process(_process_records(spark, base), keep=["timestamp"],
                              columns=["Cust", "Project_ID", "BatchID", "Time_stream"])
    return quality.late_arrivals(decoded, lateness_seconds)


def customer_code_variants(spark: SparkSession, base: str) -> DataFrame:
    """Customer codes in the process stream that differ only by case or outer white space."""
    decoded = decoded_process(_process_records(spark, base), columns=["Cust"])
    return quality.code_variants(decoded, "Cust")


def batch_scan_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per process batch: messages received and the scan numbers they span."""
    decoded = decoded_process(_process_records(spark, base), columns=["Cust", "Project_ID", "BatchID", "Scan"])
    return quality.scan_coverage(decoded)


def field_quality_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per JSON key of the process topic: absent, null, NaN and mistyped counts."""
    return quality.field_profile(_process_records(spark, base))


def short_spectra(spark: SparkSession, base: str) -> DataFrame:
    """Raman messages that lack some of the 2,200 channel keys, with how many are present."""
    counted = _spectrum_records(spark, base).select(*POSITION_COLUMNS,
                                                    decode.count_channels("value").alias("channels_present"))
    return topics.dedupe_positions(counted).where(F.col("channels_present") < N_CHANNELS)
