"""Physical plans: built-in expressions only, aggregation before joins, filters at the scan."""

from __future__ import annotations

import re

import pytest

from fleetlake.plans import driver_reports, event_reports, graph_jobs, keyed_jobs, model_jobs

BATCH_JOBS = [
    driver_reports.driver_totals, driver_reports.driver_totals_dedup, driver_reports.weekly_driver_totals,
    driver_reports.timesheet_outliers, driver_reports.driver_latest_review,
    event_reports.event_type_counts_by_driver, event_reports.driver_incident_rate,
    event_reports.top_risk_drivers, event_reports.route_event_summary, event_reports.hourly_event_profile,
    event_reports.daily_fleet_activity, event_reports.geo_grid_hotspots, event_reports.driver_name_mismatch,
    event_reports.duplicate_key_report, event_reports.approx_hours_percentiles,
    event_reports.approx_distinct_drivers_per_route, event_reports.stratified_event_sample,
    keyed_jobs.keyed_upsert, keyed_jobs.keyed_batch_diff, graph_jobs.route_network_components,
    model_jobs.unsafe_driver_classifier,
]
ROW_PYTHON = re.compile(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_expressions(spark, sf0001, job):
    assert not ROW_PYTHON.search(_plan(job(spark, sf0001)))


def test_totals_aggregate_before_the_join(spark, sf0001):
    plan = _plan(driver_reports.driver_totals(spark, sf0001))
    join = plan.find("Join")
    partial = plan.find("partial_sum(hours_logged")
    assert join != -1 and partial > join, "timesheets must be summed below the join"
    roster_scan = re.search(r"FileScan parquet \[([^\]]*)\][^\n]*driver_roster", plan)
    assert roster_scan and roster_scan.group(1).count(",") == 1, "roster scan reads two columns"


def test_prefix_lookup_reaches_the_scan(spark, sf0001, tmp_dir):
    table = keyed_jobs.load_batches(spark, sf0001, f"{tmp_dir}/t")
    plan = table.lookup(driverId=7)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(rowkeyid,7\|\), LessThan\(rowkeyid,7}\)", plan)
