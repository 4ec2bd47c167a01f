"""Report jobs over the driving-event batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import events as ev
from fleetlake.operators import sequences as seq
from fleetlake.operators.reports import SPAN_START
from fleetlake.session import scratch_path
from fleetlake.sources import tables
from fleetlake.sources.quarantine import write_split

# Name a renamed route gets by default.
DEFAULT_NEW_ROUTE = "Los Angeles to Santa Clara"


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read(spark, folder, tables.EVENTS)


def event_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's time as key text and its composite row key."""
    return ev.event_row_keys(_events(spark, folder))


def route_one_upper(spark: SparkSession, folder: str) -> str:
    """The most frequent spelling of route 1's name, upper-cased (one small aggregate)."""
    row = (_events(spark, folder).where(F.col("routeId") == 1).where(F.col("routeName").isNotNull())
           .groupBy("routeName").count()
           .orderBy(F.col("count").desc(), F.col("routeName")).first())
    return row["routeName"].upper() if row else ""


def route_rename(spark: SparkSession, folder: str, old: str | None = None,
                 new: str = DEFAULT_NEW_ROUTE) -> DataFrame:
    """Rename a route on every event, matching the old name ignoring case."""
    old = old if old is not None else route_one_upper(spark, folder)
    return ev.rename_route(_events(spark, folder), old, new)


def event_type_counts_by_driver(spark: SparkSession, folder: str) -> DataFrame:
    """Events of each canonical type per driver in the base batch, copies once."""
    return ev.type_counts_by_driver(_events(spark, folder))


def driver_incident_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Dangerous events per thousand plausible miles for each roster driver with miles."""
    return ev.incident_rate(tables.read(spark, folder, tables.ROSTER), _events(spark, folder),
                            tables.read(spark, folder, tables.TIMESHEETS))


def top_risk_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty riskiest roster drivers among those with at least 5000 miles."""
    return ev.top_risk(tables.read(spark, folder, tables.ROSTER), _events(spark, folder),
                       tables.read(spark, folder, tables.TIMESHEETS))


def route_event_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Events, dangerous events, drivers and trucks per route, names matched regardless of case and
    spacing."""
    return ev.route_summary(_events(spark, folder))


def truck_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Events, drivers and first and last event time per truck."""
    return ev.truck_activity(_events(spark, folder))


def hourly_event_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Events per UTC hour of the day and event type, to show when dangerous driving happens."""
    return ev.hourly_profile(_events(spark, folder))


def daily_fleet_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Events, dangerous events, active drivers and trucks per UTC day over both batches."""
    return ev.daily_activity(tables.both_event_batches(spark, folder))


def geo_grid_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 tenth-of-a-degree map cells with the most dangerous events."""
    return ev.grid_hotspots(_events(spark, folder))


def orphan_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events of either batch whose driver is missing from the roster, per unknown driver."""
    return ev.orphan_events(tables.both_event_batches(spark, folder),
                            tables.read(spark, folder, tables.ROSTER))


def driver_name_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver, typed name spellings and rows whose name differs from the roster's."""
    return ev.name_mismatch(_events(spark, folder), tables.read(spark, folder, tables.ROSTER))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row keys held by several rows of the base batch, with row and version counts."""
    return ev.duplicate_keys(_events(spark, folder))


def event_dedup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Distinct events flagged by conflict; rows of conflicting ids also go to the quarantine."""
    out = out or scratch_path(spark, "event-dedup")
    flagged = ev.dedup_events(_events(spark, folder))
    checked = flagged.withColumn("reason", F.when(F.col("conflict"), F.lit("conflict")))
    return write_split(checked, "reason", out).drop("reason")


def event_batch_validation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Check every base-batch event; write clean events and quarantined ones with their reason."""
    out = out or scratch_path(spark, "event-validation")
    checked = ev.validate_events(_events(spark, folder), tables.read(spark, folder, tables.ROSTER))
    return write_split(checked, "reason", out).select("eventId", "driverId", "eventTime", "reason")


def approx_distinct_drivers_per_route(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct drivers per route over both batches, in one pass with small memory."""
    return ev.approx_drivers_per_route(tables.both_event_batches(spark, folder))


def approx_hours_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of hours per entry, per week and wage plan."""
    return ev.approx_hours_percentiles(tables.read(spark, folder, tables.TIMESHEETS),
                                       tables.read(spark, folder, tables.ROSTER))


def stratified_event_sample(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """A reproducible sample: one in ten dangerous events, one in a hundred normal ones."""
    return ev.stratified_sample(_events(spark, folder), seed=seed)


def driver_event_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each driver's events split into sessions at gaps of more than thirty minutes."""
    return seq.event_sessions(_events(spark, folder))


def incident_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver, the longest run of consecutive dangerous events in time order."""
    return seq.incident_streaks(_events(spark, folder))


def event_gap_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver, the shortest, longest and mean time between consecutive events."""
    return seq.gap_stats(_events(spark, folder))


def truck_handoffs(spark: SparkSession, folder: str) -> DataFrame:
    """How often each truck changes hands between consecutive events: pooled
    trucks have many handoffs, assigned trucks few."""
    return seq.truck_handoffs(_events(spark, folder))


def driver_weekly_risk_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Dangerous events per thousand plausible miles for each roster driver and week,
    to follow whether a driver's risk falls or rises over the span."""
    start = int(dt.datetime(SPAN_START.year, SPAN_START.month, SPAN_START.day, tzinfo=dt.timezone.utc).timestamp())
    return ev.weekly_risk(tables.read(spark, folder, tables.ROSTER), _events(spark, folder),
                          tables.read(spark, folder, tables.TIMESHEETS), start)


# Expected results as SQL (DuckDB dialect) over the source tables.

CANONICAL_TYPE_SQL = """CASE lower(trim(eventType))
  WHEN 'normal' THEN 'Normal' WHEN 'overspeed' THEN 'Overspeed'
  WHEN 'lane departure' THEN 'Lane Departure' WHEN 'hard brake' THEN 'Hard Brake'
  WHEN 'unsafe following distance' THEN 'Unsafe following distance'
  WHEN 'unsafe tail distance' THEN 'Unsafe tail distance' END"""

DANGEROUS_SQL = """lower(trim(eventType)) IN
  ('overspeed', 'lane departure', 'hard brake', 'unsafe following distance', 'unsafe tail distance')"""

ROUTE_KEY_SQL = "lower(regexp_replace(trim(routeName), '\\s+', ' ', 'g'))"

TIME_TEXT_SQL = "CAST(eventTime AT TIME ZONE 'UTC' AS VARCHAR)"

ROW_KEY_SQL = f"""CAST(driverId AS VARCHAR) || '|' || CAST(truckId AS VARCHAR) || '|' ||
  CAST(eventId AS VARCHAR) || '|' || {TIME_TEXT_SQL}"""

EVENT_ROW_KEYS_SQL = f"""
SELECT eventId, {TIME_TEXT_SQL} AS eventTime, {ROW_KEY_SQL} AS rowkeyid FROM truck_events
"""

ROUTE_ONE_UPPER_SQL = """(SELECT upper(routeName) FROM truck_events
  WHERE routeId = 1 AND routeName IS NOT NULL
  GROUP BY routeName ORDER BY count(*) DESC, routeName LIMIT 1)"""

ROUTE_RENAME_SQL = f"""
SELECT eventId, CASE WHEN lower(routeName) = lower({ROUTE_ONE_UPPER_SQL})
                     THEN '{DEFAULT_NEW_ROUTE}' ELSE routeName END AS routeName
FROM truck_events
"""

EVENT_TYPE_COUNTS_BY_DRIVER_SQL = f"""
SELECT driverId, t AS eventType, count(*) AS n FROM
  (SELECT driverId, {CANONICAL_TYPE_SQL} AS t FROM (SELECT DISTINCT * FROM truck_events))
WHERE driverId IS NOT NULL AND t IS NOT NULL GROUP BY driverId, t
"""

DRIVER_INCIDENT_RATE_SQL = f"""
WITH m AS (SELECT driverId, CAST(sum(miles_logged) AS BIGINT) AS miles
           FROM (SELECT DISTINCT * FROM driver_timesheets)
           WHERE driverId IS NOT NULL AND miles_logged BETWEEN 0 AND 10000 GROUP BY driverId),
d AS (SELECT driverId, count(*) AS dangerous FROM (SELECT DISTINCT * FROM truck_events)
      WHERE driverId IS NOT NULL AND {DANGEROUS_SQL} GROUP BY driverId),
r AS (SELECT DISTINCT driverId FROM driver_roster)
SELECT r.driverId, CAST(coalesce(d.dangerous, 0) AS BIGINT) AS dangerous, m.miles,
       1000.0 * coalesce(d.dangerous, 0) / m.miles AS rate
FROM r JOIN m ON r.driverId = m.driverId LEFT JOIN d ON r.driverId = d.driverId
WHERE m.miles > 0
"""

TOP_RISK_DRIVERS_SQL = f"""
WITH x AS ({DRIVER_INCIDENT_RATE_SQL}),
n AS (SELECT driverId, max(trim(name)) AS name FROM driver_roster GROUP BY driverId)
SELECT CAST(row_number() OVER (ORDER BY rate DESC, x.driverId) AS INTEGER) AS rank,
       x.driverId, n.name, dangerous, miles, rate
FROM x LEFT JOIN n ON x.driverId = n.driverId WHERE miles >= 5000
ORDER BY rate DESC, x.driverId LIMIT 20
"""

ROUTE_EVENT_SUMMARY_SQL = f"""
SELECT route, count(*) AS events, count(*) FILTER (WHERE {DANGEROUS_SQL}) AS dangerous,
       count(DISTINCT driverId) AS drivers, count(DISTINCT truckId) AS trucks
FROM (SELECT *, {ROUTE_KEY_SQL} AS route FROM (SELECT DISTINCT * FROM truck_events))
WHERE route IS NOT NULL GROUP BY route
"""

TRUCK_ACTIVITY_SQL = """
SELECT truckId, count(*) AS events, count(DISTINCT driverId) AS drivers,
       min(eventTime) AS first_event, max(eventTime) AS last_event
FROM (SELECT DISTINCT * FROM truck_events) WHERE truckId IS NOT NULL GROUP BY truckId
"""

HOURLY_EVENT_PROFILE_SQL = f"""
SELECT CAST(hour(eventTime AT TIME ZONE 'UTC') AS INTEGER) AS hour, t AS eventType, count(*) AS n
FROM (SELECT *, {CANONICAL_TYPE_SQL} AS t FROM (SELECT DISTINCT * FROM truck_events))
WHERE eventTime IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2
"""

DAILY_FLEET_ACTIVITY_SQL = f"""
SELECT CAST(eventTime AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE {DANGEROUS_SQL}) AS dangerous,
       count(DISTINCT driverId) AS drivers, count(DISTINCT truckId) AS trucks
FROM (SELECT * FROM truck_events UNION SELECT * FROM truck_events_extra)
WHERE eventTime IS NOT NULL GROUP BY 1
"""

GEO_GRID_HOTSPOTS_SQL = f"""
WITH c AS (
  SELECT CAST(floor(latitudeColumn * 10) AS BIGINT) AS lat_cell,
         CAST(floor(longitudeColumn * 10) AS BIGINT) AS lon_cell, count(*) AS n
  FROM (SELECT DISTINCT * FROM truck_events)
  WHERE {DANGEROUS_SQL} AND latitudeColumn BETWEEN -90 AND 90 AND longitudeColumn BETWEEN -180 AND 180
    AND NOT (latitudeColumn = 0 AND longitudeColumn = 0)
  GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY n DESC, lat_cell, lon_cell) AS INTEGER) AS rank, lat_cell, lon_cell, n
FROM c ORDER BY n DESC, lat_cell, lon_cell LIMIT 25
"""

ORPHAN_EVENTS_SQL = """
SELECT driverId, count(*) AS n_events, min(eventTime) AS first_time, max(eventTime) AS last_time
FROM (SELECT * FROM truck_events UNION ALL SELECT * FROM truck_events_extra)
WHERE driverId IS NOT NULL AND driverId NOT IN (SELECT driverId FROM driver_roster)
GROUP BY driverId
"""

DRIVER_NAME_MISMATCH_SQL = """
WITH n AS (SELECT driverId, max(name) AS name FROM driver_roster GROUP BY driverId)
SELECT e.driverId, max(trim(n.name)) AS roster_name, count(DISTINCT e.driverName) AS spellings,
       count(*) FILTER (WHERE n.name IS NULL OR
         lower(regexp_replace(trim(e.driverName), '\\s+', ' ', 'g'))
         <> lower(regexp_replace(trim(n.name), '\\s+', ' ', 'g'))) AS mismatches
FROM truck_events e JOIN n ON e.driverId = n.driverId
WHERE e.driverName IS NOT NULL GROUP BY e.driverId
"""

DUPLICATE_KEY_REPORT_SQL = f"""
WITH k AS (SELECT *, {ROW_KEY_SQL} AS rowkeyid FROM truck_events)
SELECT rowkeyid, count(*) AS n_rows,
       count(DISTINCT (eventId, driverId, driverName, eventTime, eventType, latitudeColumn,
                       longitudeColumn, routeId, routeName, truckId)) AS n_versions
FROM k WHERE rowkeyid IS NOT NULL GROUP BY rowkeyid HAVING count(*) > 1
"""

EVENT_DEDUP_SQL = """
WITH d AS (SELECT DISTINCT * FROM truck_events),
v AS (SELECT eventId, count(*) AS n FROM d GROUP BY eventId)
SELECT d.*, v.n > 1 AS conflict FROM d JOIN v ON d.eventId = v.eventId
"""

EVENT_BATCH_VALIDATION_SQL = f"""
SELECT eventId, driverId, eventTime,
  CASE WHEN driverId IS NULL OR truckId IS NULL OR eventTime IS NULL THEN 'null_key'
       WHEN driverId NOT IN (SELECT driverId FROM driver_roster) THEN 'unknown_driver'
       WHEN (latitudeColumn IS NOT NULL AND latitudeColumn NOT BETWEEN -90 AND 90)
         OR (longitudeColumn IS NOT NULL AND longitudeColumn NOT BETWEEN -180 AND 180)
         OR (latitudeColumn = 0 AND longitudeColumn = 0) THEN 'bad_position'
       WHEN {CANONICAL_TYPE_SQL} IS NULL THEN 'bad_type'
  END AS reason
FROM truck_events
"""

EVENT_GAP_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM truck_events WHERE driverId IS NOT NULL AND eventTime IS NOT NULL),
g AS (SELECT driverId, eventTime,
             epoch_us(eventTime) - lag(epoch_us(eventTime)) OVER (PARTITION BY driverId ORDER BY eventTime) AS gap
      FROM d)
SELECT driverId, count(*) AS events, min(gap) / 1e6 AS min_gap_seconds, max(gap) / 1e6 AS max_gap_seconds,
       (epoch_us(max(eventTime)) - epoch_us(min(eventTime))) / 1e6 / (count(*) - 1) AS mean_gap_seconds
FROM g GROUP BY driverId HAVING count(*) >= 2
"""

INCIDENT_STREAKS_SQL = f"""
WITH e AS (SELECT driverId, eventTime, eventId, eventType, {CANONICAL_TYPE_SQL} AS t
           FROM (SELECT DISTINCT * FROM truck_events)),
o AS (SELECT driverId, t <> 'Normal' AS bad,
             row_number() OVER (PARTITION BY driverId ORDER BY eventTime, eventId, eventType) AS rn
      FROM e WHERE driverId IS NOT NULL AND eventTime IS NOT NULL AND t IS NOT NULL),
r AS (SELECT driverId, bad, rn - row_number() OVER (PARTITION BY driverId, bad ORDER BY rn) AS grp FROM o),
runs AS (SELECT driverId, max(len) AS longest FROM
           (SELECT driverId, grp, count(*) AS len FROM r WHERE bad GROUP BY driverId, grp) GROUP BY driverId)
SELECT c.driverId, c.events, coalesce(runs.longest, 0) AS longest_streak
FROM (SELECT driverId, count(*) AS events FROM o GROUP BY driverId) c LEFT JOIN runs ON c.driverId = runs.driverId
"""

DRIVER_EVENT_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM truck_events WHERE driverId IS NOT NULL AND eventTime IS NOT NULL),
g AS (SELECT driverId, eventTime,
             CASE WHEN lag(eventTime) OVER w IS NULL
                    OR epoch_us(eventTime) - lag(epoch_us(eventTime)) OVER w > 1800000000 THEN 1 ELSE 0 END AS new
      FROM d WINDOW w AS (PARTITION BY driverId ORDER BY eventTime)),
s AS (SELECT driverId, eventTime,
             sum(new) OVER (PARTITION BY driverId ORDER BY eventTime, new DESC ROWS UNBOUNDED PRECEDING) AS sid
      FROM g)
SELECT driverId, min(eventTime) AS session_start, max(eventTime) AS session_end, count(*) AS n_events
FROM s GROUP BY driverId, sid
"""

DRIVER_WEEKLY_RISK_TREND_SQL = f"""
WITH d AS (SELECT driverId,
                  CAST(floor((epoch(eventTime) - epoch(TIMESTAMPTZ '2026-01-05 00:00:00+00')) / 604800) + 1 AS INTEGER) AS week,
                  count(*) AS dangerous
           FROM (SELECT DISTINCT * FROM truck_events)
           WHERE driverId IS NOT NULL AND eventTime IS NOT NULL AND {DANGEROUS_SQL}
           GROUP BY 1, 2),
m AS (SELECT driverId, week, CAST(sum(miles_logged) AS BIGINT) AS miles
      FROM (SELECT DISTINCT * FROM driver_timesheets)
      WHERE driverId IS NOT NULL AND week BETWEEN 1 AND 13 AND miles_logged BETWEEN 0 AND 10000
      GROUP BY 1, 2 HAVING sum(miles_logged) > 0),
r AS (SELECT DISTINCT driverId FROM driver_roster)
SELECT m.driverId, m.week, CAST(coalesce(d.dangerous, 0) AS BIGINT) AS dangerous, m.miles,
       1000.0 * coalesce(d.dangerous, 0) / m.miles AS rate
FROM m JOIN r ON m.driverId = r.driverId LEFT JOIN d ON m.driverId = d.driverId AND m.week = d.week
"""

TRUCK_HANDOFFS_SQL = """
WITH e AS (SELECT DISTINCT * FROM truck_events
           WHERE truckId IS NOT NULL AND driverId IS NOT NULL AND eventTime IS NOT NULL),
o AS (SELECT truckId, driverId,
             lag(driverId) OVER (PARTITION BY truckId ORDER BY eventTime, eventId, driverId) AS prev
      FROM e)
SELECT truckId, count(*) AS events, count(DISTINCT driverId) AS drivers,
       CAST(count(*) FILTER (WHERE prev IS NOT NULL AND prev <> driverId) AS BIGINT) AS handoffs
FROM o GROUP BY truckId
"""
