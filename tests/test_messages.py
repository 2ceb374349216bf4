"""Topic-record jobs against a brute-force Python reading of the same records."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow as pa
import pytest

from tests.conftest import duck, rows_equal
from vatstream.functions import decode
from vatstream.plans import messages
from vatstream.schemas import CHANNEL_KEYS, PROCESS_FIELDS, PROCESS_TEXT_KEYS, PROCESS_TIME_KEY
from vatstream.session import read_table

TIME_RE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def _load(raw):
    if raw is None:
        return None
    try:
        obj = json.loads(bytes(raw).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return None if isinstance(v, (dict, list)) else repr(v)


def _double(v):
    return float(v) if type(v) in (int, float) else None


def _time(v):
    if isinstance(v, str) and TIME_RE.match(v):
        try:
            return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    return None


def brute_process(records):
    out = {}
    for r in records:
        pos = (r.topic, r.partition, r.offset)
        obj = _load(r.value)
        row = []
        for key, _ in PROCESS_FIELDS:
            v = None if obj is None else obj.get(key)
            if key in PROCESS_TEXT_KEYS:
                row.append(_text(v))
            elif key == PROCESS_TIME_KEY:
                row.append(_time(v))
            else:
                row.append(_double(v))
        out[pos] = tuple(row)
    return out


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_decode_process_matches_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    expected = brute_process(read_table(spark, base, "process_messages").collect())
    rows = messages.decode_process_messages(spark, base).collect()
    assert len(rows) == len(expected)
    for r in rows:
        exp = expected[(r.topic, r.partition, r.offset)]
        got = tuple(r)[3:]
        for (key, name), g, e in zip(PROCESS_FIELDS, got, exp):
            if key in PROCESS_TEXT_KEYS and isinstance(e, str) and g is not None and e != g:
                # Non-integer numbers in text fields: compare as numbers.
                assert float(g) == float(e), (r.offset, key, g, e)
                continue
            assert _same(g, e), (r.topic, r.partition, r.offset, key, g, e)


def test_decode_edge_cases(spark):
    from vatstream.functions.decode import decode_process

    # Made-up messages exercising the typing rules.
    msgs = [
        '{"Cust": "A", "BatchID": 7, "Scan": 3, " 1-Raman spec recorded": 1.0, "Temperature(T:K)": NaN}',
        '{"Cust": "A", "Temperature(T:K)": "NaN", "pH(pH:pH)": "6.5", "Time stream": "2024-03-04T00:00:00"}',
        '{bad',
        '[1, 2]',
        None,
    ]
    df = spark.createDataFrame([(m.encode() if m else None,) for m in msgs], "value binary")
    rows = decode_process(df, flag="ok").collect()
    assert rows[0].BatchID == "7" and rows[0].Scan == 3.0 and rows[0].Raman_spec_recorded == 1.0
    assert math.isnan(rows[0].Temperature) and rows[0].ok
    assert rows[1].Temperature is None and rows[1].pH is None and rows[1].Time_stream is None and rows[1].ok
    for r in rows[2:]:
        assert r.ok is False and all(v is None for v in tuple(r)[:-1])


def brute_spectrum(records):
    out = {}
    for r in records:
        obj = _load(r.value)
        if obj is None:
            out[(r.topic, r.partition, r.offset)] = (None, None, None, None, None, None)
            continue
        ident = []
        for key in ("Time stream", "Cust", "Project_ID", "BatchID", "Scan"):
            v = obj.get(key)
            if key == "Time stream":
                ident.append(_time(v))
            elif key in ("BatchID", "Scan"):
                ident.append(v if type(v) is int else None)
            else:
                ident.append(_text(v))
        ident.append([_double(obj.get(k)) for k in CHANNEL_KEYS])
        out[(r.topic, r.partition, r.offset)] = tuple(ident)
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_decode_spectrum_matches_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    expected = brute_spectrum(read_table(spark, base, "spectrum_messages").collect())
    rows = messages.decode_spectrum_messages(spark, base).collect()
    assert len(rows) == len(expected)
    for r in rows:
        exp = expected[(r.topic, r.partition, r.offset)]
        got = (r.Time_stream, r.Cust, r.Project_ID, r.BatchID, r.Scan)
        assert got == exp[:5], (r.offset, got, exp[:5])
        if exp[5] is None:
            assert r.channels is None
        else:
            assert len(r.channels) == 2200
            assert all(_same(a, b) for a, b in zip(r.channels, exp[5]))


def test_zero_fill_and_band(spark, odd):
    filled = {(r.topic, r.partition, r.offset): r for r in messages.zero_fill_spectra(spark, odd).collect()}
    raw = {(r.topic, r.partition, r.offset): r for r in messages.decode_spectrum_messages(spark, odd).collect()}
    band = {(r.topic, r.partition, r.offset): r.band for r in messages.slice_band(spark, odd).collect()}
    assert filled.keys() == raw.keys() == band.keys()
    for k, f in filled.items():
        d = raw[k]
        assert f.BatchID == (d.BatchID or 0) and f.Scan == (d.Scan or 0)
        assert f.Cust == d.Cust and f.Time_stream == d.Time_stream
        src = d.channels or [None] * 2200
        for a, b in zip(f.channels, src):
            if b is None or math.isnan(b):
                assert a == 0.0
            else:
                assert a == b
        assert band[k] == f.channels[1100:1350]


def test_band_follows_channel_labels(spark):
    from vatstream.functions.decode import decode_spectrum

    # A made-up spectrum whose every channel value equals its label.
    msg = json.dumps({k: float(k) for k in CHANNEL_KEYS}).encode()
    d = decode_spectrum(spark.createDataFrame([(msg,)], "value binary")).first()
    assert d.channels[1100:1350] == [float(c) for c in range(1300, 1050, -1)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quarantine_matches_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    expected = set()
    for table in ("process_messages", "spectrum_messages"):
        for r in read_table(spark, base, table).collect():
            if r.value is None:
                expected.add((r.topic, r.partition, r.offset, None, "null"))
            elif _load(r.value) is None:
                expected.add((r.topic, r.partition, r.offset, bytes(r.value).decode("utf-8", "replace"), "unparsable"))
    got = {tuple(r) for r in messages.quarantine_malformed_messages(spark, base).collect()}
    assert got == expected


def test_topic_replay_and_end_offsets(spark, odd):
    con = duck(odd)
    union = "(SELECT * FROM process_messages UNION ALL SELECT * FROM spectrum_messages)"
    expected = con.execute(
        f"SELECT DISTINCT topic, partition, \"offset\", decode(key), decode(value), timestamp FROM {union}"
    ).fetchall()
    rows_equal([tuple(r) for r in messages.topic_replay(spark, odd).collect()], expected)
    ends = con.execute(
        f"SELECT topic, partition, max(\"offset\") + 1, count(DISTINCT \"offset\") FROM {union} GROUP BY ALL"
    ).fetchall()
    rows_equal([tuple(r) for r in messages.partition_end_offsets(spark, odd).collect()], ends)


def test_dedupe_keeps_one_copy_per_position(spark, odd):
    con = duck(odd)
    (n,) = con.execute("SELECT count(*) FROM (SELECT DISTINCT topic, partition, \"offset\" FROM process_messages)").fetchone()
    rows = messages.dedupe_messages(spark, odd).collect()
    assert len(rows) == n == len({(r.topic, r.partition, r.offset) for r in rows})


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_field_profile_matches_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    seen = {}
    for r in read_table(spark, base, "process_messages").collect():
        seen[(r.topic, r.partition, r.offset)] = r.value
    counts = {k: [0, 0, 0, 0] for k, _ in PROCESS_FIELDS}
    for value in seen.values():
        obj = _load(value)
        if obj is None:
            continue
        for key, _ in PROCESS_FIELDS:
            c = counts[key]
            if key not in obj:
                c[0] += 1
                continue
            v = obj[key]
            is_num = type(v) in (int, float)
            if v is None:
                c[1] += 1
            elif isinstance(v, float) and math.isnan(v):
                c[2] += 1
            elif key in ("Cust", "Project_ID", PROCESS_TIME_KEY):
                c[3] += not isinstance(v, str)
            elif key == "BatchID":
                c[3] += not (isinstance(v, str) or is_num)
            else:
                c[3] += not is_num
    got = {r.field: [r.absent, r.null_values, r.nan_values, r.mistyped]
           for r in messages.field_quality_profile(spark, base).collect()}
    assert got == counts


def test_short_spectra_matches_brute_force(spark, odd):
    expected = {}
    for r in read_table(spark, odd, "spectrum_messages").collect():
        obj = _load(r.value)
        if obj is not None:
            n = sum(1 for k in CHANNEL_KEYS if k in obj)
            if n < 2200:
                expected[(r.topic, r.partition, r.offset)] = n
    got = {(r.topic, r.partition, r.offset): r.channels_present for r in messages.short_spectra(spark, odd).collect()}
    assert got == expected


def test_late_arrivals_match_brute_force(spark, sf001):
    expected = set()
    stamps = {(r.topic, r.partition, r.offset): r.timestamp for r in read_table(spark, sf001, "process_messages").collect()}
    for pos, row in brute_process(read_table(spark, sf001, "process_messages").collect()).items():
        t = row[3]
        if t is None:
            continue
        reading = (t - dt.timedelta(hours=7)).replace(tzinfo=dt.timezone.utc)
        broker = stamps[pos].replace(tzinfo=dt.timezone.utc) if stamps[pos].tzinfo is None else stamps[pos]
        delay = (broker - reading).total_seconds()
        if delay > 3600:
            expected.add((pos, round(delay, 3)))
    got = {((r.topic, r.partition, r.offset), round(r.delay_seconds, 3))
           for r in messages.late_arrival_report(spark, sf001).collect()}
    assert got == expected


def test_customer_code_variants(spark, odd):
    per_raw = {}
    for pos, row in brute_process(read_table(spark, odd, "process_messages").collect()).items():
        if row[0] is not None:
            per_raw[row[0]] = per_raw.get(row[0], 0) + 1
    groups = {}
    for raw in per_raw:
        groups.setdefault(raw.strip().upper(), []).append(raw)
    expected = {(norm, raw, per_raw[raw]) for norm, raws in groups.items() if len(raws) > 1 for raw in raws}
    got = {tuple(r) for r in messages.customer_code_variants(spark, odd).collect()}
    assert got == expected


def test_batch_scan_coverage(spark, odd):
    groups = {}
    for row in brute_process(read_table(spark, odd, "process_messages").collect()).values():
        if row[2] is None:
            continue
        g = groups.setdefault((row[0], row[1], row[2]), [0, set()])
        g[0] += 1
        if row[4] is not None:
            g[1].add(row[4])
    got = {(r.Cust, r.Project_ID, r.BatchID): r for r in messages.batch_scan_coverage(spark, odd).collect()}
    assert got.keys() == groups.keys()
    for k, (n, scans) in groups.items():
        r = got[k]
        assert r.rows == n and r.distinct_scans == len(scans)
        finite = [s for s in scans if not math.isnan(s)]
        if scans and finite and len(finite) == len(scans):
            assert r.first_scan == min(finite) and r.last_scan == max(finite)


def test_spectra_are_decoded_a_few_at_a_time():
    values = pa.array([b'{"2400": 1.5}', None, b"[]"] * 500)
    pieces = list(decode.spectrum_decoder(["2400"]).func(iter([values, values[:0], values[:1]])))
    assert max(map(len, pieces)) <= decode.MESSAGES_AT_ONCE
    assert [x["channels"] for p in pieces for x in p.to_pylist()] == [[1.5], None, None] * 500 + [[1.5]]


def test_decoded_channels_tell_nan_from_null(spark):
    df = spark.createDataFrame([(b'{"2400": NaN, "2399": null, "2398": 1}',)], "value binary")
    nan, *others = decode.decode_spectrum(df, keys=["2400", "2399", "2398"]).first().channels
    assert math.isnan(nan) and others == [None, 1.0]
