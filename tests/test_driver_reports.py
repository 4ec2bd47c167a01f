"""Driver and timesheet reports against expected-result SQL, plus hand-made edge cases."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlake.operators import reports
from fleetlake.plans import driver_reports as jobs
from tests.helpers import assert_same_rows

CASES = [
    ("driver_totals", jobs.DRIVER_TOTALS_SQL),
    ("driver_timesheet_join", jobs.DRIVER_TIMESHEET_JOIN_SQL),
    ("report_preview", jobs.REPORT_PREVIEW_SQL),
    ("driver_totals_dedup", jobs.DRIVER_TOTALS_DEDUP_SQL),
    ("weekly_driver_totals", jobs.WEEKLY_DRIVER_TOTALS_SQL),
    ("weekly_pay_estimate", jobs.WEEKLY_PAY_ESTIMATE_SQL),
    ("timesheet_late_submissions", jobs.TIMESHEET_LATE_SUBMISSIONS_SQL),
    ("timesheet_validation", jobs.TIMESHEET_VALIDATION_SQL),
    ("orphan_timesheets", jobs.ORPHAN_TIMESHEETS_SQL),
    ("timesheet_activity_audit", jobs.TIMESHEET_ACTIVITY_AUDIT_SQL),
    ("driver_roster_dedup", jobs.DRIVER_ROSTER_DEDUP_SQL),
    ("driver_latest_review", jobs.DRIVER_LATEST_REVIEW_SQL),
    ("timesheet_outliers", jobs.TIMESHEET_OUTLIERS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, sql)


def test_totals_hand_made(spark):
    # Made-up roster and timesheets with NULL measures, an unknown and a NULL driver.
    roster = spark.createDataFrame(
        [(10, "Ana Ruiz"), (11, "Lee, Sam"), (12, "Noor Haddad"), (13, "Kim Osei")],
        "driverId bigint, name string")
    sheets = spark.createDataFrame(
        [(10, 40, 2000), (10, 35, 1800), (11, 50, None), (11, None, 900), (13, None, None),
         (99, 10, 100), (None, 5, 50)],
        "driverId bigint, hours_logged int, miles_logged int")
    got = {r.driverId: (r.HOURS_LOGGED, r.MILES_LOGGED)
           for r in reports.driver_totals(roster, sheets).collect()}
    assert got == {10: (75, 3800), 11: (50, 900), 12: (None, None), 13: (None, None)}
    assert reports.join_activity(roster, sheets).count() == 6
    doubled = reports.driver_totals(roster.union(roster), sheets.union(sheets))
    assert doubled.where("driverId = 10").first().HOURS_LOGGED == 300


def test_totals_equal_before_and_after_join(spark, sf001):
    roster = spark.read.parquet(f"{sf001}/driver_roster.parquet")
    sheets = spark.read.parquet(f"{sf001}/driver_timesheets.parquet")
    eager = reports.driver_totals(roster, sheets)
    lazy = (roster.join(sheets.select("driverId", "hours_logged", "miles_logged"), "driverId", "left")
            .groupBy("driverId", "name")
            .agg(F.sum("hours_logged").alias("HOURS_LOGGED"), F.sum("miles_logged").alias("MILES_LOGGED")))
    assert eager.exceptAll(lazy).count() == 0 and lazy.exceptAll(eager).count() == 0


def test_median_from_counts_even_and_odd(spark):
    counts = spark.createDataFrame([(1, 1, 1), (1, 2, 1), (1, 10, 2), (2, 3, 3), (2, 8, 1)],
                                   "g int, v int, n long")
    got = {r.g: r.median for r in reports.median_from_counts(counts, "g", "v").collect()}
    assert got == {1: 6.0, 2: 3.0}


DRIVER = st.one_of(st.none(), st.integers(1, 5))
MEASURE = st.one_of(st.none(), st.integers(-5, 999))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["a", "b"])), min_size=1, max_size=6),
       st.lists(st.tuples(DRIVER, MEASURE, MEASURE), max_size=12))
def test_eager_totals_equal_totals_after_the_join(spark, roster_rows, sheet_rows):
    # Made-up rosters and timesheets with repeats, NULLs and unknown drivers.
    roster = spark.createDataFrame(roster_rows, "driverId bigint, name string")
    sheets = spark.createDataFrame(sheet_rows, "driverId bigint, hours_logged int, miles_logged int")
    eager = reports.driver_totals(roster, sheets)
    lazy = (roster.join(sheets, "driverId", "left").groupBy("driverId", "name")
            .agg(F.sum("hours_logged").alias("HOURS_LOGGED"), F.sum("miles_logged").alias("MILES_LOGGED")))
    assert sorted(eager.collect()) == sorted(lazy.collect())
