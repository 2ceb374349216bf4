"""Streams equal batch: drained streaming jobs against the batch functions, with restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vatstream.operators import metrics
from vatstream.plans.scoring import process_network, spectrum_model
from vatstream.schemas import POSITION_COLUMNS
from vatstream.session import new_work_dir, read_table
from vatstream.sources.topics import dedupe_positions, topic_stream
from vatstream.streaming import jobs
from vatstream.streaming.panels import LiveSums
from vatstream.streaming.sinks import AppendWithQuarantine, IdempotentAppend


def _dirs(spark, purpose):
    root = new_work_dir(spark, purpose)
    return f"{root}/landing", f"{root}/out", f"{root}/checkpoint"


def _stage(df, landing, files=3):
    df.repartition(files).write.mode("append").parquet(landing)


def _halves(records):
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_end"))
    tagged = records.join(ends, ["topic", "partition"])
    return (tagged.where(F.col("offset") < F.col("_end") / 2).drop("_end"),
            tagged.where(F.col("offset") >= F.col("_end") / 2).drop("_end"))


def _rows(df, cols):
    return sorted(str(tuple(r)) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def process_batch(spark, odd):
    net = process_network(spark, odd)
    batch = dedupe_positions(jobs.score_process_records(read_table(spark, odd, "process_messages"), net))
    return net, batch


def test_process_stream_with_restart_equals_batch(spark, odd, process_batch):
    net, batch = process_batch
    landing, out, ckpt = _dirs(spark, "test-process")
    records = read_table(spark, odd, "process_messages")
    first, rest = _halves(records)
    _stage(first, landing)
    q, sink = jobs.start_process_scoring(topic_stream(spark, path=landing, max_per_trigger=1), net, out, ckpt,
                                         jobs.DRAIN)
    jobs.run_to_end(q)
    # Redeliver part of the first half after the restart: it must not be stored again.
    _stage(rest.unionByName(first.limit(5)), landing)
    q, sink = jobs.start_process_scoring(topic_stream(spark, path=landing, max_per_trigger=1), net, out, ckpt,
                                         jobs.DRAIN)
    jobs.run_to_end(q)
    stored = sink.read(spark)
    assert stored.count() == stored.select(*POSITION_COLUMNS).distinct().count()
    assert _rows(stored, jobs.PROCESS_OUTPUT) == _rows(batch, jobs.PROCESS_OUTPUT)
    totals = sink.totals(spark).first()
    n = batch.count()
    assert totals.messages == n == totals.scored + totals.fallback
    assert totals.malformed == batch.where(~F.col("is_object")).count()
    assert totals.fallback == batch.where(~F.col("score_ok")).count()
    quarantined = sink.read_quarantine(spark)
    assert quarantined.count() == totals.malformed
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_replayed_batch_is_stored_once(spark, odd):
    sink = IdempotentAppend(new_work_dir(spark, "test-replay"), counters={"rows_seen": F.count(F.lit(1))})
    df = read_table(spark, odd, "process_results")
    first, second = df.limit(10), df.limit(3)
    sink(first, 0)
    sink(second, 1)
    sink(second, 1)
    assert sink.read(spark).count() == 13
    assert sink.totals(spark).first().rows_seen == 13


def test_crash_before_ledger_is_ignored(spark, odd):
    sink = IdempotentAppend(new_work_dir(spark, "test-crash"))
    df = read_table(spark, odd, "process_results").limit(4)
    # A delivery whose files landed but whose ledger row never did: it is never read,
    # and the replayed batch is stored once.
    df.withColumns({"batch_id": F.lit(0).cast("long"), "attempt": F.lit("crashed")}).write.partitionBy(
        "batch_id", "attempt").parquet(sink.table)
    sink(df, 0)
    assert sink.read(spark).count() == 4


def test_live_prediction_mean_equals_batch(spark, odd, process_batch):
    net, batch = process_batch
    landing, out, ckpt = _dirs(spark, "test-live")
    records = read_table(spark, odd, "process_messages")
    keys = ["time", "Cust", "Project_ID"]
    # The newer half comes first; after a restart the rest follows, with copies of what was there.
    first, rest = _halves(records)
    for part in (rest, first.unionByName(rest.limit(300))):
        _stage(part, landing, files=3)
        scored = jobs.score_process_records(topic_stream(spark, path=landing, max_per_trigger=1), net)
        sums = LiveSums(out, keys, "prediction")
        jobs.run_to_end(jobs.start_merging(metrics.with_utc_time(scored), sums, ckpt, jobs.DRAIN))
    # All offsets have come, so what is kept about them is one range for each partition.
    positions = sums.sums.state(spark)["notes"]["positions"]
    ends = records.groupBy("partition").agg(F.count_distinct("offset").alias("n"), F.min("offset").alias("low"),
                                            F.max("offset").alias("high")).collect()
    assert all(len(positions[f'["operation_metric", {r.partition}]']) <= r.high - r.low + 2 - r.n for r in ends)
    live = sums.read(spark).select(*keys, F.col("mean").alias("Predict"))
    expected = metrics.prediction_mean(batch.select("Time_stream", "Cust", "Project_ID", "prediction"))
    got = {tuple(r[:3]): r.Predict for r in live.collect()}
    exp = {tuple(r[:3]): r.Predict for r in expected.collect()}
    assert got.keys() == exp.keys()
    for k in exp:
        assert abs(got[k] - exp[k]) <= 1e-9 * max(1.0, abs(exp[k]))


def test_streaming_dedup_across_restart(spark, odd):
    landing, out, ckpt = _dirs(spark, "test-dedup")
    records = read_table(spark, odd, "process_messages")
    first, rest = _halves(records)
    _stage(first, landing)
    q, sink = jobs.start_dedup(topic_stream(spark, path=landing, max_per_trigger=1), out, ckpt, jobs.DRAIN)
    jobs.run_to_end(q)
    _stage(first.unionByName(rest), landing)
    q, sink = jobs.start_dedup(topic_stream(spark, path=landing, max_per_trigger=1), out, ckpt, jobs.DRAIN)
    jobs.run_to_end(q)
    stored = sink.read(spark)
    expected = records.select(*POSITION_COLUMNS).distinct().count()
    assert stored.count() == expected == stored.select(*POSITION_COLUMNS).distinct().count()


def test_spectrum_stream_equals_batch(spark, odd):
    model = spectrum_model(spark, odd)
    landing, out, ckpt = _dirs(spark, "test-spectrum")
    records = read_table(spark, odd, "spectrum_messages")
    _stage(records, landing, files=2)
    q, sink = jobs.start_spectrum_scoring(topic_stream(spark, path=landing, max_per_trigger=1), model, out, ckpt,
                                          jobs.DRAIN)
    jobs.run_to_end(q)
    batch = jobs.score_spectrum_records(dedupe_positions(records), model)
    cols = POSITION_COLUMNS + ["Cust", "BatchID", "Scan", "prediction", "score_ok"]
    assert _rows(sink.read(spark), cols) == _rows(batch, cols)
    quarantine_cols = ["topic", "partition", "offset", "raw_text", "reason"]
    assert _rows(sink.read_quarantine(spark), quarantine_cols) == _rows(
        batch.where(~F.col("is_object")), quarantine_cols)


def test_sink_with_nothing_committed(spark):
    sink = IdempotentAppend(new_work_dir(spark, "test-empty"), counters={"rows_seen": F.count(F.lit(1))})
    assert sink.totals(spark).first().rows_seen == 0


def test_sink_of_empty_batches_reads_as_empty(spark, odd):
    sink = IdempotentAppend(new_work_dir(spark, "test-empty-batches"))
    none = read_table(spark, odd, "process_results").where("false")
    sink(none, 0)
    assert sink.read(spark).schema == none.schema and sink.read(spark).isEmpty()


def test_new_sink_knows_earlier_batches(spark, odd):
    path, df = new_work_dir(spark, "test-reopened"), read_table(spark, odd, "process_results").limit(2)
    for batch in (0, 1, 3):
        IdempotentAppend(path)(df, batch)
    reopened = IdempotentAppend(path)
    assert [reopened.committed(spark, batch) for batch in range(5)] == [True, True, False, True, False]


def test_many_batches_at_once_equal_one_by_one(spark):
    rows = spark.range(40).selectExpr("id", "id % 10 <> 0 as is_object", "id div 4 as batch")
    sink = AppendWithQuarantine(new_work_dir(spark, "test-many"), ["id"], counters={"odd": F.count_if(F.expr("id % 2 = 1"))})
    sink(rows.where("batch = 3").drop("batch"), 3)
    sink.append_many(rows.where("batch < 6"), "batch")
    sink.append_many(rows, "batch")
    sink(rows.where("batch = 9").drop("batch"), 9)
    assert sorted(r.id for r in sink.read(spark).collect()) == list(range(40))
    assert sorted(r.id for r in sink.read_quarantine(spark).collect()) == [0, 10, 20, 30]
    assert tuple(sink.totals(spark).first()) == (40, 20)
