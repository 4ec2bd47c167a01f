"""Report jobs over the roster, timesheets and safety reviews.

Each job takes the session and the folder holding the source tables and
returns its result as a DataFrame (lazily, except where it must write).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import reports
from fleetlake.session import scratch_path
from fleetlake.sources import tables
from fleetlake.sources.quarantine import write_split


def driver_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total hours and miles per roster driver; NULL totals for drivers with nothing logged."""
    return reports.driver_totals(tables.read(spark, folder, tables.ROSTER),
                                 tables.read(spark, folder, tables.TIMESHEETS))


def driver_timesheet_join(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows left-joined to their timesheet rows."""
    return reports.join_activity(tables.read(spark, folder, tables.ROSTER),
                                 tables.read(spark, folder, tables.TIMESHEETS))


def report_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first twenty rows of the totals report in driver order."""
    return reports.report_preview(driver_totals(spark, folder))


def driver_totals_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Totals with reloaded copies removed from both the roster and the timesheets."""
    return reports.driver_totals_dedup(tables.read(spark, folder, tables.ROSTER),
                                       tables.read(spark, folder, tables.TIMESHEETS))


def weekly_driver_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Entries, hours and miles per driver and week, reloaded copies counted once."""
    return reports.weekly_driver_totals(tables.read(spark, folder, tables.TIMESHEETS))


def weekly_pay_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated pay per roster driver and week, by hours or miles as the wage plan says."""
    return reports.weekly_pay(tables.read(spark, folder, tables.ROSTER), tables.read(spark, folder, tables.TIMESHEETS),
                              tables.read(spark, folder, tables.PAY_RATES))


def timesheet_late_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Timesheet entries sent more than a week after the end of the week they cover."""
    return reports.late_submissions(tables.read(spark, folder, tables.TIMESHEETS))


def timesheet_validation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Check every timesheet entry; write clean entries and quarantined ones with their reason.

    Returns both outputs read back, the clean rows with a NULL reason.
    """
    out = out or scratch_path(spark, "timesheet-validation")
    checked = reports.validate_timesheets(tables.read(spark, folder, tables.TIMESHEETS),
                                          tables.read(spark, folder, tables.ROSTER))
    return write_split(checked, "reason", out)


def timesheet_activity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Logged weeks without driving, and driving without a timesheet."""
    return reports.activity_audit(tables.read(spark, folder, tables.TIMESHEETS), tables.both_event_batches(spark, folder))


def orphan_timesheets(spark: SparkSession, folder: str) -> DataFrame:
    """Timesheet entries naming drivers missing from the roster, per unknown driver."""
    return reports.orphan_timesheets(tables.read(spark, folder, tables.TIMESHEETS),
                                     tables.read(spark, folder, tables.ROSTER))


def driver_roster_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One clean roster row per driver: copies collapsed, names trimmed, copies counted."""
    return reports.roster_dedup(tables.read(spark, folder, tables.ROSTER))


def driver_latest_review(spark: SparkSession, folder: str) -> DataFrame:
    """Each reviewed driver's review count and latest verdict, with the roster name."""
    return reports.latest_review(tables.read(spark, folder, tables.REVIEWS),
                                 tables.read(spark, folder, tables.ROSTER))


def timesheet_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Entries whose hours lie far from the driver's usual hours (median and MAD)."""
    return reports.hours_outliers(tables.read(spark, folder, tables.TIMESHEETS))


# Expected results as SQL (DuckDB dialect) over the source tables, one statement per job.

DRIVER_TOTALS_SQL = """
SELECT r.driverId, r.name,
       CAST(sum(t.hours_logged) AS BIGINT) AS HOURS_LOGGED,
       CAST(sum(t.miles_logged) AS BIGINT) AS MILES_LOGGED
FROM driver_roster r LEFT JOIN driver_timesheets t ON r.driverId = t.driverId
GROUP BY r.driverId, r.name
"""

DRIVER_TIMESHEET_JOIN_SQL = """
SELECT r.driverId, r.name, t.hours_logged, t.miles_logged
FROM driver_roster r LEFT JOIN driver_timesheets t ON r.driverId = t.driverId
"""

REPORT_PREVIEW_SQL = f"""
SELECT * FROM ({DRIVER_TOTALS_SQL}) ORDER BY driverId, name NULLS FIRST LIMIT 20
"""

DRIVER_TOTALS_DEDUP_SQL = """
WITH r AS (SELECT DISTINCT * FROM driver_roster), t AS (SELECT DISTINCT * FROM driver_timesheets)
SELECT r.driverId, r.name,
       CAST(sum(t.hours_logged) AS BIGINT) AS HOURS_LOGGED,
       CAST(sum(t.miles_logged) AS BIGINT) AS MILES_LOGGED
FROM r LEFT JOIN t ON r.driverId = t.driverId
GROUP BY r.driverId, r.name
"""

WEEKLY_DRIVER_TOTALS_SQL = """
SELECT driverId, week, count(*) AS entries,
       CAST(sum(hours_logged) AS BIGINT) AS hours, CAST(sum(miles_logged) AS BIGINT) AS miles
FROM (SELECT DISTINCT * FROM driver_timesheets)
WHERE driverId IS NOT NULL AND week IS NOT NULL
GROUP BY driverId, week
"""

TIMESHEET_LATE_SUBMISSIONS_SQL = """
WITH t AS (
  SELECT *, epoch_us(submitted_at)
            - (epoch_us(TIMESTAMPTZ '2026-01-05 00:00:00+00') + CAST(week AS BIGINT) * 7 * 86400000000) AS late_us
  FROM driver_timesheets WHERE week BETWEEN 1 AND 13)
SELECT driverId, week, submitted_at, CAST(floor(late_us / 86400000000) AS INTEGER) AS days_late
FROM t WHERE late_us > 7 * 86400000000
"""

TIMESHEET_VALIDATION_SQL = """
SELECT t.*,
  CASE WHEN t.driverId IS NULL THEN 'missing_driver'
       WHEN t.driverId NOT IN (SELECT driverId FROM driver_roster) THEN 'unknown_driver'
       WHEN week IS NULL OR week NOT BETWEEN 1 AND 13 THEN 'bad_week'
       WHEN hours_logged IS NOT NULL AND hours_logged NOT BETWEEN 0 AND 168 THEN 'bad_hours'
       WHEN miles_logged IS NOT NULL AND miles_logged NOT BETWEEN 0 AND 10000 THEN 'bad_miles'
  END AS reason
FROM driver_timesheets t
"""

ORPHAN_TIMESHEETS_SQL = """
SELECT driverId, count(*) AS n_rows, min(week) AS first_week, max(week) AS last_week
FROM driver_timesheets
WHERE driverId IS NOT NULL AND driverId NOT IN (SELECT driverId FROM driver_roster)
GROUP BY driverId
"""

DRIVER_ROSTER_DEDUP_SQL = """
SELECT driverId, max(trim(name)) AS name, max(location) AS location, max(certified) AS certified,
       max(wage_plan) AS wage_plan, count(*) AS copies
FROM driver_roster GROUP BY driverId
"""

DRIVER_LATEST_REVIEW_SQL = """
WITH c AS (SELECT driverId, count(*) AS reviews FROM safety_reviews GROUP BY driverId),
v AS (SELECT driverId, verdict, reviewed_at,
             row_number() OVER (PARTITION BY driverId ORDER BY reviewed_at DESC, review_id DESC) AS rn
      FROM safety_reviews WHERE verdict IS NOT NULL),
n AS (SELECT driverId, max(trim(name)) AS name FROM driver_roster GROUP BY driverId)
SELECT c.driverId, n.name, c.reviews, v.verdict, v.reviewed_at
FROM c LEFT JOIN v ON c.driverId = v.driverId AND v.rn = 1 LEFT JOIN n ON c.driverId = n.driverId
"""

TIMESHEET_OUTLIERS_SQL = """
WITH t AS (SELECT driverId, week, hours_logged FROM driver_timesheets
           WHERE driverId IS NOT NULL AND hours_logged IS NOT NULL),
m AS (SELECT driverId, median(hours_logged) AS med FROM t GROUP BY driverId),
d AS (SELECT t.driverId, median(abs(t.hours_logged - m.med)) AS mad FROM t JOIN m USING (driverId) GROUP BY t.driverId)
SELECT t.driverId, t.week, t.hours_logged, CAST(m.med AS DOUBLE) AS med, CAST(d.mad AS DOUBLE) AS mad
FROM t JOIN m USING (driverId) JOIN d USING (driverId)
WHERE d.mad > 0 AND abs(t.hours_logged - m.med) > 5 * d.mad
"""

WEEKLY_PAY_ESTIMATE_SQL = """
WITH entries AS (SELECT DISTINCT * FROM driver_timesheets),
drivers AS (SELECT DISTINCT driverId, wage_plan FROM driver_roster),
paid AS (
  SELECT d.driverId, e.week, d.wage_plan,
         CASE d.wage_plan WHEN 'hours' THEN sum(e.hours_logged) FILTER (e.hours_logged BETWEEN 0 AND 168)
                          WHEN 'miles' THEN sum(e.miles_logged) FILTER (e.miles_logged BETWEEN 0 AND 10000) END AS quantity
  FROM drivers d JOIN entries e ON e.driverId = d.driverId AND e.week BETWEEN 1 AND 13
  GROUP BY d.driverId, e.week, d.wage_plan)
SELECT driverId, week, wage_plan, CAST(quantity AS BIGINT) AS quantity,
       CAST(quantity * (SELECT arg_max(rate_cents, rate_id) FROM pay_rates r WHERE r.wage_plan = paid.wage_plan) AS BIGINT) AS pay_cents
FROM paid
"""

TIMESHEET_ACTIVITY_AUDIT_SQL = """
WITH e AS (
  SELECT driverId, CAST(date_diff('day', DATE '2026-01-05', d) // 7 + 1 AS INT) AS week,
         count(DISTINCT eventId) AS events, count(DISTINCT d) AS active_days
  FROM (SELECT driverId, eventId, CAST(eventTime AT TIME ZONE 'UTC' AS DATE) AS d
        FROM (SELECT * FROM truck_events UNION ALL SELECT * FROM truck_events_extra))
  WHERE driverId IS NOT NULL AND d BETWEEN DATE '2026-01-05' AND DATE '2026-04-05' GROUP BY 1, 2),
t AS (
  SELECT driverId, week, sum(hours_logged) FILTER (hours_logged BETWEEN 0 AND 168) AS hours,
         sum(miles_logged) FILTER (miles_logged BETWEEN 0 AND 10000) AS miles
  FROM (SELECT DISTINCT * FROM driver_timesheets) WHERE driverId IS NOT NULL AND week BETWEEN 1 AND 13 GROUP BY 1, 2),
b AS (
  SELECT driverId, week, coalesce(events, 0) AS events, coalesce(active_days, 0) AS active_days,
         CAST(coalesce(hours, 0) AS BIGINT) AS hours, CAST(coalesce(miles, 0) AS BIGINT) AS miles
  FROM e FULL OUTER JOIN t USING (driverId, week))
SELECT *, CASE WHEN events = 0 THEN 'no_driving' WHEN hours = 0 AND miles = 0 THEN 'nothing_logged' ELSE 'both' END AS status
FROM b WHERE events > 0 OR hours > 0 OR miles > 0
"""
