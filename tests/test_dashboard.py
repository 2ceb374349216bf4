"""Dashboard panels against the same panels written as plain SQL, on the regular and the odd tables."""

from __future__ import annotations

import math
import re

import pytest

from tests.conftest import duck, rows_equal
from vatstream.session import new_work_dir
from vatstream.plans import dashboard

CASES = [
    ("spectrum_prediction_mean", dashboard.SPECTRUM_PREDICTION_MEAN_SQL, False),
    ("process_prediction_mean", dashboard.PROCESS_PREDICTION_MEAN_SQL, False),
    ("temperature_mean", dashboard.TEMPERATURE_MEAN_SQL, False),
    ("process_prediction_count", dashboard.PROCESS_PREDICTION_COUNT_SQL, False),
    ("spectrum_prediction_count", dashboard.SPECTRUM_PREDICTION_COUNT_SQL, False),
    ("last_temperature", dashboard.LAST_TEMPERATURE_SQL, False),
    ("spectrum_prediction_series", dashboard.SPECTRUM_PREDICTION_SERIES_SQL, False),
    ("newest_process_values", dashboard.NEWEST_PROCESS_VALUES_SQL, False),
    ("newest_process_values_top_k", dashboard.NEWEST_PROCESS_VALUES_TOP_K_SQL, True),
    ("scan_mean", dashboard.SCAN_MEAN_SQL, False),
    ("newest_values_column_totals", dashboard.NEWEST_VALUES_COLUMN_TOTALS_SQL, False),
    ("local_to_utc", dashboard.LOCAL_TO_UTC_SQL, False),
    ("time_range_filter", dashboard.TIME_RANGE_FILTER_SQL, False),
    ("score_fallback_summary", dashboard.SCORE_FALLBACK_SUMMARY_SQL, False),
    ("stored_duplicate_rows", dashboard.STORED_DUPLICATE_ROWS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_panel_matches_sql(spark, request, folder, name, sql, ordered):
    base = request.getfixturevalue(folder)
    actual = [tuple(r) for r in getattr(dashboard, name)(spark, base).collect()]
    expected = duck(base).execute(sql).fetchall()
    if ordered:
        # Rows tied on every sort column are interchangeable: compare the sort columns in order.
        rows_equal([r[:4] for r in actual], [r[:4] for r in expected], ordered=True)
    else:
        rows_equal(actual, expected)


def _is_sorted(values, descending=False, nulls_first=False):
    present = [v for v in values if v is not None]
    nulls = [v for v in values if v is None]
    if nulls:
        if nulls_first:
            assert values[: len(nulls)] == nulls
        else:
            assert values[len(present):] == nulls
    assert present == sorted(present, reverse=descending)


def test_orders(spark, odd):
    _is_sorted([r.time for r in dashboard.process_prediction_mean(spark, odd).collect()])
    _is_sorted([r.time for r in dashboard.spectrum_prediction_series(spark, odd).collect()])
    _is_sorted([r.time for r in dashboard.newest_process_values(spark, odd).collect()], descending=True,
               nulls_first=True)
    _is_sorted([r.Cust for r in dashboard.process_prediction_count(spark, odd).collect()])


def test_share_of_total_sums_to_100(spark, sf001):
    rows = dashboard.process_batch_rows(spark, sf001).collect()
    assert abs(sum(r.percent for r in rows) - 100.0) < 1e-9


def test_approx_quantiles_within_rank_error(spark, odd):
    con = duck(odd)
    exact = {}
    for cust, values in con.execute(
        "SELECT Cust, list(Temperature ORDER BY Temperature) FROM process_results "
        "WHERE Temperature IS NOT NULL AND NOT isnan(Temperature) GROUP BY Cust"
    ).fetchall():
        exact[cust] = values
    rows = dashboard.approx_temperature_quantiles(spark, odd).collect()
    assert {r.Cust for r in rows} == set(
        c for (c,) in con.execute("SELECT DISTINCT Cust FROM process_results").fetchall()
    )
    for r in rows:
        values = exact.get(r.Cust, [])
        if not values:
            assert r.p50 is None
            continue
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            import math

            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.Cust, got)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_approx_distinct_batches_close(spark, sf001):
    con = duck(sf001)
    exact = dict(con.execute("SELECT Cust, count(DISTINCT BatchID) FROM process_results GROUP BY Cust").fetchall())
    for r in dashboard.approx_distinct_batches(spark, sf001).collect():
        assert abs(r.batches - exact[r.Cust]) <= 0.15 * max(exact[r.Cust], 1)


def test_last_temperature_skips_trailing_null(spark):
    from vatstream.operators.metrics import last_not_null

    # A made-up series whose last reading has no value.
    df = spark.createDataFrame(
        [("A", "2024-01-01 00:00:00", 4.0), ("A", "2024-01-01 00:00:05", 5.0), ("A", "2024-01-01 00:00:10", None)],
        "Cust string, t string, v double",
    ).selectExpr("Cust", "cast(t as timestamp_ntz) as time", "v as Temperature")
    row = last_not_null(df, ["Cust"], "time", "Temperature").first()
    assert row.Temperature == 5.0


def test_time_filter_without_bounds_keeps_all(spark, odd):
    from vatstream.operators.metrics import time_range_filter
    from vatstream.session import read_table

    df = read_table(spark, odd, "process_results")
    assert time_range_filter(df).count() == df.count()


def test_time_filter_pushes_to_scan(spark, sf001):
    plan = dashboard.time_range_filter(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Time_stream), GreaterThanOrEqual(Time_stream" in plan


def test_dashboard_refresh_writes_every_panel(spark, sf001):
    rows = dashboard.dashboard_refresh_job(spark, sf001).collect()
    assert {r.panel for r in rows} == set(dashboard.PANELS)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_window_mean_matches_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    actual = [tuple(r) for r in dashboard.process_prediction_window_mean(spark, base).collect()]
    expected = duck(base).execute(dashboard.PROCESS_PREDICTION_WINDOW_MEAN_SQL).fetchall()
    rows_equal(actual, expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_latest_batch_reading(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = dashboard.latest_batch_reading(spark, base).collect()
    expected = duck(base).execute(dashboard.LATEST_BATCH_READING_KEYS_SQL).fetchall()
    rows_equal([tuple(r)[:4] for r in rows], expected)
    con = duck(base)
    for r in rows[:50]:
        (best_scan,) = con.execute(
            "SELECT max(Scan) FROM process_results WHERE Cust IS NOT DISTINCT FROM ? AND "
            "Project_ID IS NOT DISTINCT FROM ? AND BatchID = ? AND Time_stream - INTERVAL 7 HOUR = ?",
            [r.Cust, r.Project_ID, r.BatchID, r.time],
        ).fetchone()
        assert (best_scan is None and r.Scan is None) or best_scan == r.Scan or (
            best_scan is not None and r.Scan is not None and math.isnan(best_scan) and math.isnan(r.Scan))


def test_pivot_matches_series(spark, odd):
    series = {}
    for r in dashboard.temperature_mean(spark, odd).collect():
        series[(r.time, r.Cust)] = r.Temperature
    path = new_work_dir(spark, "test-pivot")
    dashboard.temperature_series_pivot(spark, odd).write.parquet(path)  # storage refuses names alike but for case
    pivot = spark.read.parquet(path)
    assert len({c.lower() for c in pivot.columns}) == len(pivot.columns)
    custs = [c for c in pivot.columns if c != "time"]
    seen = 0
    for row in pivot.collect():
        for c in custs:
            key = (row.time, None if c == "null" else re.sub(r"_\d+$", "", c))
            v = row[c]
            if key in series:
                exp = series[key]
                assert (v is None and exp is None) or v == exp or (math.isnan(v) and math.isnan(exp))
                seen += 1
            else:
                assert v is None
    assert seen == len(series)
