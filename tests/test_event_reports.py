"""Event analytics against expected-result SQL, and laws for the approximate and sampled ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fleetlake.plans import event_reports as jobs
from tests.helpers import assert_same_rows, duck

CASES = [
    ("event_row_keys", jobs.EVENT_ROW_KEYS_SQL),
    ("route_rename", jobs.ROUTE_RENAME_SQL),
    ("event_type_counts_by_driver", jobs.EVENT_TYPE_COUNTS_BY_DRIVER_SQL),
    ("driver_incident_rate", jobs.DRIVER_INCIDENT_RATE_SQL),
    ("top_risk_drivers", jobs.TOP_RISK_DRIVERS_SQL),
    ("route_event_summary", jobs.ROUTE_EVENT_SUMMARY_SQL),
    ("truck_activity", jobs.TRUCK_ACTIVITY_SQL),
    ("hourly_event_profile", jobs.HOURLY_EVENT_PROFILE_SQL),
    ("daily_fleet_activity", jobs.DAILY_FLEET_ACTIVITY_SQL),
    ("geo_grid_hotspots", jobs.GEO_GRID_HOTSPOTS_SQL),
    ("orphan_events", jobs.ORPHAN_EVENTS_SQL),
    ("driver_name_mismatch", jobs.DRIVER_NAME_MISMATCH_SQL),
    ("duplicate_key_report", jobs.DUPLICATE_KEY_REPORT_SQL),
    ("event_dedup", jobs.EVENT_DEDUP_SQL),
    ("event_batch_validation", jobs.EVENT_BATCH_VALIDATION_SQL),
    ("driver_weekly_risk_trend", jobs.DRIVER_WEEKLY_RISK_TREND_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_drivers_per_route_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.route: r.drivers for r in jobs.approx_distinct_drivers_per_route(spark, folder).collect()}
    _, exact = duck(folder, f"""
        SELECT {jobs.ROUTE_KEY_SQL} AS route, count(DISTINCT driverId)
        FROM (SELECT * FROM truck_events UNION ALL SELECT * FROM truck_events_extra)
        WHERE routeName IS NOT NULL AND driverId IS NOT NULL GROUP BY 1""")
    assert set(got) == {r for r, _ in exact}
    for route, n in exact:
        slack = 0.1 * n + (2 if n < 100 else 0)
        assert abs(got[route] - n) <= slack, (route, got[route], n)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hours_percentiles_within_rank_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.week, r.wage_plan): r for r in jobs.approx_hours_percentiles(spark, folder).collect()}
    _, groups = duck(folder, """
        WITH p AS (SELECT driverId, max(wage_plan) AS wage_plan FROM driver_roster GROUP BY driverId)
        SELECT t.week, p.wage_plan, list(t.hours_logged ORDER BY t.hours_logged)
        FROM driver_timesheets t JOIN p ON t.driverId = p.driverId
        WHERE t.week BETWEEN 1 AND 13 AND t.hours_logged BETWEEN 0 AND 168 GROUP BY 1, 2""")
    assert set(got) == {(w, p) for w, p, _ in groups}
    for week, plan, values in groups:
        row = got[(week, plan)]
        n = len(values)
        assert row.entries == n
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (week, plan, q, v)


def test_stratified_sample_laws(spark, sf001):
    sample = jobs.stratified_event_sample(spark, sf001, seed=7)
    again = jobs.stratified_event_sample(spark, sf001, seed=7)
    assert sample.exceptAll(again).count() == 0 and again.exceptAll(sample).count() == 0
    base = spark.read.parquet(f"{sf001}/truck_events.parquet").distinct()
    assert sample.exceptAll(base).count() == 0
    assert sample.count() == sample.distinct().count()
    t = F.lower(F.trim(F.col("eventType")))
    n_by = dict(base.groupBy(t.alias("t")).count().collect())
    k_by = dict(sample.groupBy(t.alias("t")).count().collect())
    for ty, n in n_by.items():
        if ty not in ("normal", "overspeed", "lane departure", "hard brake",
                      "unsafe following distance", "unsafe tail distance"):
            assert ty not in k_by
            continue
        p = 0.01 if ty == "normal" else 0.1
        assert abs(k_by.get(ty, 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 2


@pytest.mark.parametrize("name,sql", [c for c in CASES if c[0] in
                                      ("event_row_keys", "hourly_event_profile", "daily_fleet_activity")],
                         ids=["event_row_keys", "hourly_event_profile", "daily_fleet_activity"])
def test_utc_answers_in_a_non_utc_session(spark, sf001, name, sql):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = getattr(jobs, name)(spark, sf001)
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    from tests.helpers import duck
    _, want = duck(sf001, sql)
    from collections import Counter
    assert Counter(tuple(r) for r in rows) == Counter(tuple(r) for r in want)
