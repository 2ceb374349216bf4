"""Input that is rare but must not lose data; all values are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from vatstream.functions.decode import decode_process, decode_spectrum_value
from vatstream.functions.encode import encode_json
from vatstream.operators.scoring import score_with
from vatstream.plans import messages
from vatstream.plans.scoring import spectrum_model
from vatstream.sources.history import HISTORY_COLUMNS, HISTORY_LABELS, parse_history
from vatstream.streaming.jobs import score_spectrum_records


def test_labels_after_many_other_columns_are_read(spark):
    others = [f"extra {i}" for i in range(40)]
    header = ",".join(f'"{label}"' for label in [*others, *HISTORY_LABELS])
    values = [float(i) for i in range(len(HISTORY_LABELS))]
    line = ",".join([*('"a,b"' for _ in others), *map(str, values)])
    lines = spark.createDataFrame([("f", 1, header), ("f", 2, line), ("f", 3, "1,2")], "file_name string, line_no int, line string")
    rows = sorted(parse_history(lines).collect(), key=lambda r: r.row_no)
    assert [rows[0][c] for c in HISTORY_COLUMNS] == values
    assert [rows[1][c] for c in HISTORY_COLUMNS] == [None] * len(values)


def test_only_whole_json_objects_are_readable(spark):
    values = {'{"Cust":"A"}': "A", '{"Cust":"A"} x': None, "{'Cust':'A'}": None, "": None, " ": None, "[]": None,
              '{"Cust":"A"},{"Cust":"B"}': None, '{"Cust":"A"': None, "{bad": None, "7": None, "null": None,
              '{"Cust":"A"}] trailing text': None, '{"Cust":"A"},{}]': None, ' {"Cust":"B"}\n': "B"}
    rows = spark.createDataFrame([(v, v.encode()) for v in values], "raw string, value binary")
    got = {r.raw: (r.Cust, r.ok) for r in decode_process(rows, keep=["raw"], flag="ok", columns=["Cust"]).collect()}
    assert got == {raw: (cust, cust is not None) for raw, cust in values.items()}


def test_huge_integers_affect_their_channel_only(spark, odd):
    for digits in (400, 5000):
        value = '{"2400":-%s,"2399":7,"BatchID":3}' % ("9" * digits)
        got = decode_spectrum_value(value.encode(), ["2400", "2399"])
        assert got["channels"] == [float("-inf"), 7.0] and got["BatchID"] == 3 and got["is_object"]
    records = spark.createDataFrame([("t", 0, 1, value.encode(), dt.datetime(2024, 3, 4))],
                                    "topic string, partition int, offset long, value binary, timestamp timestamp")
    row = score_spectrum_records(records, spectrum_model(spark, odd)).first()
    assert row.BatchID == 3 and row.is_object


def test_reports_parse_each_message_once(spark, odd):
    for report in (messages.field_quality_profile, messages.late_arrival_report, messages.customer_code_variants,
                   messages.batch_scan_coverage):
        assert report(spark, odd)._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_one_bad_row_leaves_its_batch_scored(spark):
    def make():
        def predict(x):
            if (x == 0).any() or (x == 3).any():
                raise ValueError("no zeros or threes")
            return x.sum(axis=1)
        return predict

    rows = spark.createDataFrame([(i, [float(i), 1.0] if i else None) for i in range(6)], "i int, x array<double>")
    got = {r.i: (r.prediction, r.score_ok) for r in score_with(rows.coalesce(1), F.col("x"), make).collect()}
    assert got == {i: (i + 1.0, True) if i not in (0, 3) else (0.0, False) for i in range(6)}
    assert np.isfinite([p for p, _ in got.values()]).all()


def test_local_times_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 0, 5),)], "t timestamp_ntz")
        assert row.select(encode_json(row)).first()[0] == '{"t":"2024-03-10 02:30:00"}'
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
