"""Merged tables: any division of the rows, replays, crashes and a second writer."""

from __future__ import annotations

import itertools

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from vatstream.functions.decode import decode_process
from vatstream.plans import dashboard
from vatstream.plans.scoring import process_network
from vatstream.session import new_work_dir, read_table
from vatstream.sources.topics import dedupe_positions
from vatstream.sources.versions import VersionLog
from vatstream.streaming import merged, panels
from vatstream.streaming.merged import MergedTable, add_to_ranges
from vatstream.streaming.panels import LivePanels
from vatstream.streaming.sinks import IdempotentAppend


def _sums(df):
    return df.groupBy("k").agg(F.sum("v").alias("v"))


def _rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), "k string, v long")


def _texts(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_ranges_join_neighbours():
    for order in itertools.permutations([1, 2, 3, 7, 9]):
        ranges = []
        for n in order:
            ranges = add_to_ranges(ranges, [n])
        assert ranges == [[1, 3], [7, 7], [9, 9]]
    assert add_to_ranges([[1, 3], [9, 9]], [[2, 8]]) == [[1, 9]]


@pytest.mark.parametrize("fanout", [1, 2, 8])
def test_sums_count_every_batch_once(spark, fanout):
    path = new_work_dir(spark, "test-merged")
    for batch in [3, 0, 1, 1, 4, 3, 2, 0]:  # out of order and delivered again, each time by a new writer
        MergedTable(path, _sums, fanout)(_rows(spark, ("a", 10 ** batch), (None, 1)), batch)
    table = MergedTable(path, _sums, fanout)
    assert {r.k: r.v for r in table.read(spark).collect()} == {"a": 11111, None: 5}
    assert table.state(spark)["batches"] == {"stream": [[0, 4]]}
    assert len(table.state(spark)["parts"]) <= 2 or fanout == 8


def test_a_version_cut_short_is_passed_over(spark):
    table = MergedTable(new_work_dir(spark, "test-crash"), _sums)
    table(_rows(spark, ("a", 1)), 0)
    with pytest.raises(Py4JJavaError):  # another writer has committed this version
        table.log.commit(spark, 0, {})
    store, file = table.log._file(spark, "000000000001.json")
    store.create(file, False).close()  # what a crash leaves behind
    assert table.read(spark).first().v == 1


def test_replaced_parts_are_removed_after_a_while(spark, monkeypatch):
    monkeypatch.setattr(merged, "KEPT_VERSIONS", 2)
    path = new_work_dir(spark, "test-removal")
    MergedTable(path, _sums, 1)(_rows(spark, ("a", 1)), 0)
    table = MergedTable(path, _sums, 1)
    for batch in range(1, 6):
        table(_rows(spark, ("a", 1)), batch)
    store, parts = VersionLog(f"{path}/parts")._file(spark)
    # The part in force, the two before it, and the one that an earlier writer made.
    assert len(store.listStatus(parts)) == 4
    assert table.read(spark).first().v == 6


def test_a_refresh_reads_new_batches_only_and_late_rows_count(spark, odd):
    root = new_work_dir(spark, "test-panels")
    stored = {name: IdempotentAppend(f"{root}/{name}") for name in ("process_results", "spectrum_results")}
    rows = {name: read_table(spark, odd, name).withColumn("_part", F.abs(F.hash("Time_stream", "Scan")) % 3) for name in stored}

    def deliver(part: int) -> dict:
        for name, table in stored.items():
            table(rows[name].where(F.col("_part") == part).drop("_part"), part)
        return LivePanels(f"{root}/panels", stored).refresh(spark)

    assert deliver(2) == {"process_results": [2], "spectrum_results": [2]}
    assert deliver(0) == {"process_results": [0], "spectrum_results": [0]}
    assert deliver(0) == {}
    assert deliver(1) == {"process_results": [1], "spectrum_results": [1]}
    got = LivePanels(f"{root}/panels", stored).read(spark)
    for panel, value in [("spectrum_prediction_mean", "Predict"), ("process_prediction_mean", "Predict"),
                         ("temperature_mean", "Temperature"), ("process_prediction_count", "Predict"),
                         ("spectrum_prediction_count", "Predict"), ("process_batch_rows", "Number of BatchID"),
                         ("spectrum_batch_rows", "Number of BatchID")]:
        want = getattr(dashboard, panel)(spark, odd)
        keys = [c for c in ("time", "Cust", "Project_ID") if c in want.columns]
        rounded = F.round(F.col(value).cast("double"), 6)
        assert _texts(got.where(F.col("panel") == panel).select(*keys, F.round("value", 6))) == _texts(
            want.select(*keys, rounded)), panel
