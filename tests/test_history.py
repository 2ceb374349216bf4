"""Recorded CSV runs: parsing, numbering, stamping, tagging, scoring, backfill and encoding."""

from __future__ import annotations

import csv
import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck
from vatstream.operators.sequence import running_count
from vatstream.plans import history, scoring
from vatstream.schemas import MEASUREMENT_COLUMNS, MEASUREMENT_KEYS, PROCESS_COLUMNS
from vatstream.session import new_work_dir, read_table
from vatstream.sources.history import HISTORY_LABELS, RecordedRuns, parse_history, read_history_files


def brute_history(lines):
    files = {}
    for r in lines:
        files.setdefault(r.file_name, {})[r.line_no] = r.line
    out = {}
    for name, by_no in files.items():
        header = next(csv.reader([by_no[1].rstrip("\r")]))
        pos = {label: i for i, label in enumerate(header)}
        row_no = 0
        for no in sorted(k for k in by_no if k > 1):
            line = by_no[no].rstrip("\r")
            if line == "":
                continue
            row_no += 1
            fields = next(csv.reader([line]))
            vals = []
            for label in HISTORY_LABELS:
                i = pos.get(label)
                v = fields[i].strip() if i is not None and i < len(fields) else ""
                vals.append(float(v) if v != "" else None)
            out[(name, row_no)] = vals
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_scan_matches_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    expected = brute_history(read_table(spark, base, "history_lines").collect())
    rows = history.history_scan(spark, base).collect()
    got = {(r.file_name, r.row_no): list(r)[2:] for r in rows}
    assert len(rows) == len(got) == len(expected)
    assert got == expected


def test_block_numbering_matches_plain_numbering(spark, odd):
    lines = read_table(spark, odd, "history_lines")
    small = parse_history(lines, block_size=7).collect()
    plain = parse_history(lines).collect()
    assert sorted(map(tuple, small)) == sorted(map(tuple, plain))


def test_running_count_crosses_blocks(spark):
    # Made-up rows: one group of 50 ordered rows where every third row counts.
    df = spark.createDataFrame([("g", i, i % 3 == 0) for i in range(1, 51)], "k string, o int, hit boolean")
    got = {r.o: r.n for r in running_count(df, ["k"], "o", F.col("hit"), "n", block_size=4).collect()}
    assert got == {i: i // 3 for i in range(1, 51)}


def test_numbering_and_cap(spark, odd):
    numbered = history.number_history_scans(spark, odd).collect()
    start = dt.datetime(2024, 5, 1)
    for r in numbered:
        assert r.Time_stream == start + dt.timedelta(seconds=5 * (r.Scan - 1))
    capped = history.first_scans(spark, odd, n=3).collect()
    per_file = {}
    for r in numbered:
        per_file[r.file_name] = max(per_file.get(r.file_name, 0), r.Scan)
    assert len(capped) == sum(min(3, n) for n in per_file.values())
    assert all(r.Scan <= 3 for r in capped)
    assert history.first_scans(spark, odd).where(F.col("Scan") > 101).count() == 0


def test_merge_keeps_everything(spark, odd):
    merged = history.merge_process_feeds(spark, odd)
    assert merged.columns == PROCESS_COLUMNS
    live = spark.read.parquet(f"{odd}/process_messages.parquet").select("topic", "partition", "offset").distinct().count()
    recorded = history.history_scan(spark, odd).count()
    assert merged.count() == live + recorded
    tagged = merged.where(F.col("Cust") == "HIS")
    assert tagged.where(F.col("Time_stream").isNotNull()).count() == 0


def test_backfill_round_trip(spark, odd):
    records = history.history_backfill_job(spark, odd).collect()
    expected = brute_history(read_table(spark, odd, "history_lines").collect())
    assert len(records) == len(expected)
    start = dt.datetime(2024, 5, 1)
    for r in records:
        assert r.topic == "operation_metric"
        obj = json.loads(bytes(r.value).decode())
        assert bytes(r.key).decode() == str(obj["Scan"])
        assert obj["Cust"] == "HIS" and obj["Project_ID"] == "HIS-01"
        vals = expected[(obj["BatchID"], obj["Scan"])]
        stamp = start + dt.timedelta(seconds=5 * (obj["Scan"] - 1))
        assert obj["Time stream"] == stamp.strftime("%Y-%m-%d %H:%M:%S")
        assert "Time (h)" not in obj
        for key, v in zip(MEASUREMENT_KEYS, vals[1:]):
            assert obj[key] == v


def test_backfill_decodes_back(spark, odd):
    from vatstream.functions.decode import decode_process

    records = history.backfill_messages(history.history_scan(spark, odd), "HIS", "HIS-01", "2024-05-01 00:00:00", 5)
    decoded = decode_process(records).collect()
    scanned = {(r.file_name, r.row_no): r for r in history.history_scan(spark, odd).collect()}
    for d in decoded:
        src = scanned[(d.BatchID, int(d.Scan))]
        for c in MEASUREMENT_COLUMNS:
            a, b = d[c], src[c]
            assert (a is None and b is None) or a == b or (math.isnan(a) and math.isnan(b))


def test_encode_process_messages(spark, odd):
    stored = read_table(spark, odd, "process_results").collect()
    encoded = history.encode_process_messages(spark, odd).collect()
    assert len(encoded) == len(stored)
    for s, e in zip(stored, encoded):
        obj = json.loads(bytes(e.value).decode())
        assert list(obj) == list(s.asDict())
        scan = s.Scan
        if scan is None or math.isnan(scan):
            assert e.key is None
        else:
            assert bytes(e.key).decode() == str(int(scan))
        for c, v in s.asDict().items():
            got = obj[c]
            if v is None or (isinstance(v, float) and math.isnan(v)):
                assert got is None
            elif isinstance(v, dt.datetime):
                assert got == v.strftime("%Y-%m-%d %H:%M:%S")
            else:
                assert got == v


def test_score_recorded_history(spark, odd):
    net = scoring.process_network(spark, odd)
    rows = {(r.file_name, r.Scan): r for r in history.score_recorded_history(spark, odd).collect()}
    scanned = history.history_scan(spark, odd).collect()
    assert len(rows) == len(scanned)
    import numpy as np

    for s in scanned:
        r = rows[(s.file_name, s.row_no)]
        x = [s.Sugar_feed_rate, s.Water_for_injection_dilution, s.Substrate_concentration, s.Temperature,
             s.Dissolved_oxygen_concentration, s.Vessel_Volume, s.pH]
        if any(v is None or not math.isfinite(v) for v in x):
            assert r.prediction == 0.0 and r.score_ok is False
        else:
            fs, fw, sub, t, do2, v, ph = x
            exp = float(np.float32(net.predict(np.array([[fs * sub, fw, t, do2, v, ph, t]]))[0]))
            assert math.isclose(r.prediction, exp, rel_tol=1e-6, abs_tol=1e-5)


def test_history_duckdb_count(spark, sf001):
    con = duck(sf001)
    (n,) = con.execute(
        "SELECT count(*) FROM history_lines WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> ''"
    ).fetchone()
    assert history.history_scan(spark, sf001).count() == n


def test_file_without_header_keeps_rows(spark):
    # Made-up recorded file whose header line is missing: rows stay, fields are null.
    lines = spark.createDataFrame(
        [("a.csv", 2, "0.2,1,2"), ("a.csv", 3, ""), ("a.csv", 4, "0.4,3,4\r")],
        "file_name string, line_no int, line string",
    )
    rows = sorted(parse_history(lines).collect(), key=lambda r: r.row_no)
    assert [r.row_no for r in rows] == [1, 2]
    assert all(r.time_h is None and r.Aeration_rate is None for r in rows)


def test_split_files_give_the_rows_of_whole_ones(spark, odd, tmp_path):
    lines = read_table(spark, odd, "history_lines").collect()
    files: dict[str, list] = {}
    for r in lines:
        files.setdefault(r.file_name, []).append((r.line_no, r.line))
    made = {**{name: "".join(line + "\n" for _, line in sorted(rows)) for name, rows in files.items()},
            "made up+1 %.csv": "\n".join(["Time (h),Temperature (K)", "0.2,3", "", "0.4,"]), "empty.csv": ""}
    names = sorted(made)
    table = RecordedRuns(new_work_dir(spark, "test-recorded"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # many splits for each file
    try:
        for some in (names[::2], names, names):
            for name in some:
                path = tmp_path / "runs" / name
                path.parent.mkdir(parents=True, exist_ok=True)
                path.write_text(made[name], newline="")
            new = table.add_folder(spark, str(tmp_path / "runs"))
        assert new == 0
        read = read_history_files(spark, str(tmp_path / "runs"))
        assert sorted((r.file_name, r.line_no, r.line) for r in read.collect()) == sorted(
            (name, i, line) for name, text in made.items() for i, line in enumerate(text.removesuffix("\n").split("\n"), 1) if text)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(r.file_name for r in table.files(spark).collect()) == [n for n in names if made[n]]
    got = table.read(spark)
    want = history.history_scan(spark, odd)
    assert got.columns == want.columns
    known = got.where(F.col("file_name").isin(*files))
    assert sorted(map(str, known.collect())) == sorted(map(str, want.collect()))
    assert [(r.row_no, r.time_h) for r in got.where("file_name like 'made%'").orderBy("row_no").collect()] == [(1, 0.2), (2, 0.4)]
