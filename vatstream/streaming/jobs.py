"""The streaming jobs: score the process and Raman topics, keep live metrics, dedupe a feed.

Every job is a stateless or keyed-state transformation of a topic stream
(`vatstream.sources.topics.topic_stream`), written through an exactly-once sink
with a checkpoint, so a stop and restart neither skips nor repeats a message:

* the source's committed offsets live in the checkpoint;
* redelivered copies of a position are dropped by streaming deduplication, whose
  seen-position state is checkpointed too (optionally bounded by a watermark);
* each micro-batch lands idempotently (`vatstream.streaming.sinks`).

Decoding and scoring reuse the batch functions, so a drained stream equals the
batch job over the same records.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vatstream.functions import decode
from vatstream.functions.features import select_features, valid_features
from vatstream.operators import scoring
from vatstream.operators.models import ProcessNetwork, SpectrumModel
from vatstream.operators.requests import Predictor
from vatstream.schemas import (
    BAND_COLUMNS,
    BAND_HIGH,
    CHANNEL_KEYS,
    MODEL_INPUT_COLUMNS,
    N_BAND,
    POSITION_COLUMNS,
    PROCESS_COLUMNS,
    channel_index,
)
from vatstream.streaming.merged import MergedTable
from vatstream.streaming.panels import LiveSums
from vatstream.streaming.sinks import AppendWithQuarantine, IdempotentAppend

LIVE_TRIGGER = "5 seconds"
PROCESS_COUNTERS = ["messages", "malformed", "scored", "fallback"]


@dataclass
class Trigger:
    """How a query runs: every `interval` while live, or once over all available input."""

    interval: str | None = LIVE_TRIGGER
    available_now: bool = False

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer


DRAIN = Trigger(interval=None, available_now=True)


def drop_redeliveries(stream: DataFrame, horizon: str | None = None, event_time: str = "timestamp") -> DataFrame:
    """Pass each topic position once across micro-batches and restarts.

    Without `horizon` every seen position is kept in checkpointed state (exact, state
    grows with the topic). With `horizon`, positions are forgotten once the broker
    time watermark passes them by that much, which bounds state when copies are
    known to arrive within the horizon.
    """
    if horizon:
        return stream.withWatermark(event_time, horizon).dropDuplicatesWithinWatermark(POSITION_COLUMNS)
    return stream.dropDuplicates(POSITION_COLUMNS)


def score_process_records(records: DataFrame, net: ProcessNetwork, fallback: float | None = 0.0) -> DataFrame:
    """Decode and score process records (batch or stream): positions, 40 columns, prediction, score_ok.

    `is_object` says whether the value was a readable JSON object; it feeds the
    malformed-message counter. For unreadable values `raw_text` and `reason` carry
    what the quarantine table stores (both null otherwise).
    """
    staged = records.withColumns({
        "raw_text": F.col("value").cast("string"),
        "reason": F.when(F.col("value").isNull(), F.lit("null")).otherwise(F.lit("unparsable")),
    })
    decoded = decode.decode_process(staged, keep=POSITION_COLUMNS + ["timestamp", "raw_text", "reason"],
                                    flag="is_object")
    quarantine = {
        "raw_text": F.when(~F.col("is_object"), F.col("raw_text")),
        "reason": F.when(~F.col("is_object"), F.col("reason")),
    }
    return scoring.score_process_network(decoded.withColumns(quarantine), net, fallback=fallback)


QUARANTINE_COLUMNS = POSITION_COLUMNS + ["raw_text", "reason"]
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("raw_text", T.StringType()),
    T.StructField("reason", T.StringType()),
])


PROCESS_OUTPUT = POSITION_COLUMNS + PROCESS_COLUMNS + ["prediction", "score_ok"]


def process_counters() -> dict:
    return {
        "messages": F.count(F.lit(1)),
        "malformed": F.count(F.when(~F.col("is_object"), True)),
        "scored": F.count(F.when(F.col("score_ok"), True)),
        "fallback": F.count(F.when(~F.col("score_ok"), True)),
    }


def start_process_scoring(stream: DataFrame, net: ProcessNetwork, out: str, checkpoint: str,
                          trigger: Trigger = Trigger(), dedup_horizon: str | None = None,
                          name: str | None = None) -> tuple[StreamingQuery, IdempotentAppend]:
    """Start the process scoring job: decode, validate, score, append exactly once.

    Rows are never dropped: malformed or incomplete messages are kept with the
    fallback prediction and score_ok false. Counters (messages, malformed, scored,
    fallback) are observed on every micro-batch, so they appear in the query's
    progress reports, and are stored with each committed batch.
    """
    # Decode and score first, then drop redeliveries: scoring is per row, and the
    # deduplicating exchange then carries compact typed rows instead of raw JSON.
    scored = drop_redeliveries(score_process_records(stream, net), dedup_horizon)
    observed = scored.observe("process_scoring", *[e.alias(n) for n, e in process_counters().items()])
    sink = AppendWithQuarantine(out, QUARANTINE_COLUMNS, counters=process_counters(),
                                quarantine_schema=QUARANTINE_SCHEMA)
    writer = observed.select(*PROCESS_OUTPUT, "is_object", "raw_text", "reason").writeStream.foreachBatch(sink).option(
        "checkpointLocation", checkpoint
    )
    if name:
        writer = writer.queryName(name)
    return trigger.apply(writer).start(), sink


def start_remote_scoring(stream: DataFrame, make_predictor: Callable[[], Predictor], out: str, checkpoint: str,
                         trigger: Trigger = Trigger(), time_limit: float = 5.0,
                         at_once: int = 256) -> tuple[StreamingQuery, IdempotentAppend]:
    """Score process messages through a predictor that may fail or never answer, one request per reading.

    The predictor gets the seven inputs in their stored order. Every message gives one row:
    position, prediction (0.0 without a usable answer) and the outcome, as `scoring.score_with`
    defines it. Redeliveries are dropped before anything is sent.
    """
    readings = drop_redeliveries(decode.decode_process(stream, keep=POSITION_COLUMNS, columns=MODEL_INPUT_COLUMNS))
    scored = scoring.score_with(readings, select_features(), make_predictor, batch_size=1, valid=valid_features(),
                                time_limit=time_limit, at_once=at_once)
    sink = IdempotentAppend(out)
    writer = scored.select(*POSITION_COLUMNS, "prediction", "outcome").writeStream.foreachBatch(sink)
    return trigger.apply(writer.option("checkpointLocation", checkpoint)).start(), sink


def spectrum_band_keys() -> list[str]:
    start = channel_index(BAND_HIGH)
    return CHANNEL_KEYS[start:start + N_BAND]


def score_spectrum_records(records: DataFrame, model: SpectrumModel, fallback: float | None = 0.0) -> DataFrame:
    """Decode the band, zero-fill and score Raman records (batch or stream).

    Output: positions, broker time, `is_object` with the quarantine columns
    `raw_text` and `reason` (null for readable values), identity (batch and scan
    zero-filled), the 250 band channels as ch_1300 ... ch_1051, prediction and
    score_ok. Only the band's keys are read from each message; channels outside it
    play no part. Decode and score run in one Arrow UDF per batch.
    """
    udf = scoring.spectrum_message_udf(model, spectrum_band_keys(), fallback=fallback)
    staged = records.select(*POSITION_COLUMNS, "timestamp", "value", udf(F.col("value")).alias("_s"))
    unreadable = ~F.col("_s.is_object")
    return staged.select(
        *POSITION_COLUMNS, "timestamp", F.col("_s.is_object").alias("is_object"),
        F.when(unreadable, F.col("value").cast("string")).alias("raw_text"),
        F.when(unreadable, F.when(F.col("value").isNull(), F.lit("null")).otherwise(F.lit("unparsable"))).alias(
            "reason"),
        decode.local_time(F.col("_s.time_text")).alias("Time_stream"),
        F.col("_s.Cust").alias("Cust"), F.col("_s.Project_ID").alias("Project_ID"),
        F.col("_s.BatchID").alias("BatchID"), F.col("_s.Scan").alias("Scan"),
        *[F.col("_s.band")[i].alias(c) for i, c in enumerate(BAND_COLUMNS)],
        F.col("_s.prediction").cast("float").alias("prediction"),
        F.col("_s.score_ok").alias("score_ok"),
    )


SPECTRUM_OUTPUT = POSITION_COLUMNS + ["Time_stream", "Cust", "Project_ID", "BatchID", "Scan"] + BAND_COLUMNS + [
    "prediction", "score_ok"]


def start_spectrum_scoring(stream: DataFrame, model: SpectrumModel, out: str, checkpoint: str,
                           trigger: Trigger = Trigger(), dedup_horizon: str | None = None,
                           name: str | None = None) -> tuple[StreamingQuery, IdempotentAppend]:
    """Start the Raman scoring job: decode the band, zero-fill, score, append exactly once.

    Unreadable messages are kept (scored as flat spectra, as the stored table shows)
    and also written to the sink's quarantine table.
    """
    scored = drop_redeliveries(score_spectrum_records(stream, model), dedup_horizon)
    counters = {
        "messages": F.count(F.lit(1)),
        "malformed": F.count(F.when(~F.col("is_object"), True)),
        "scored": F.count(F.when(F.col("score_ok"), True)),
        "fallback": F.count(F.when(~F.col("score_ok"), True)),
    }
    sink = AppendWithQuarantine(out, QUARANTINE_COLUMNS, counters=counters, quarantine_schema=QUARANTINE_SCHEMA)
    observed = scored.observe("spectrum_scoring", *[e.alias(n) for n, e in counters.items()])
    writer = observed.select(*SPECTRUM_OUTPUT, "is_object", "raw_text", "reason").writeStream.foreachBatch(sink).option(
        "checkpointLocation", checkpoint
    )
    if name:
        writer = writer.queryName(name)
    return trigger.apply(writer).start(), sink


def start_merging(rows: DataFrame, table: MergedTable | LiveSums, checkpoint: str,
                  trigger: Trigger = Trigger()) -> StreamingQuery:
    """Merge a stream's rows into a table with every micro-batch; the table is all the state there is.

    A table belongs to one checkpoint: micro-batches are told apart by their ids.
    """
    return trigger.apply(rows.writeStream.foreachBatch(table).option("checkpointLocation", checkpoint)).start()


def start_dedup(stream: DataFrame, out: str, checkpoint: str, trigger: Trigger = Trigger(),
                horizon: str | None = None) -> tuple[StreamingQuery, IdempotentAppend]:
    """Pass each topic position downstream once, across micro-batches and restarts."""
    sink = IdempotentAppend(out)
    writer = drop_redeliveries(stream, horizon).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start(), sink


def run_until_caught_up(query: StreamingQuery) -> None:
    """Let a triggered (live) query process everything available so far, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    err = query.exception()
    if err is not None:
        raise err


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a drain-mode query to finish and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
