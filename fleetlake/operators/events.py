"""Analytics over the driving-event batches.

Most reports first collapse exact copies (rows equal in every column) with
``distinct``, one shuffle hashed on all columns, so no single key can make
that step skewed.  Aggregates after it use map-side partial aggregation, so
a driver or truck with a large share of the events sends one partial row per
map task rather than all of its events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import (canonical_event_type, comparable_name,
                                         composite_key, is_dangerous, replace_value,
                                         route_key, strip_ws)
from fleetlake.functions.timefmt import utc_date, utc_hour, utc_text
from fleetlake.operators.reports import roster_ids
from fleetlake.sources.tables import EVENT_COLUMNS


def with_row_key(df: DataFrame, name: str = "rowkeyid", time_column: str = "eventTime") -> DataFrame:
    """Cast the event time to its key text in place and add the composite row key
    ``driverId|truckId|eventId|time``; NULL when any part is NULL."""
    spark = df.sparkSession
    df = df.withColumn(time_column, utc_text(spark, F.col(time_column)))
    key = composite_key([F.col("driverId"), F.col("truckId"), F.col("eventId"), F.col(time_column)])
    return df.withColumn(name, key)


def event_row_keys(events: DataFrame) -> DataFrame:
    """Each event's id, its time as key text and its composite row key (copies kept)."""
    return with_row_key(events).select("eventId", "eventTime", "rowkeyid")


def rename_route(events: DataFrame, old: str, new: str, keep_unmatched: bool = True) -> DataFrame:
    """Each event's id and route, renamed where it equals ``old`` ignoring case."""
    return events.select("eventId", replace_value(F.col("routeName"), old, new, keep_unmatched).alias("routeName"))


def type_counts_by_driver(events: DataFrame) -> DataFrame:
    """Distinct events per driver and canonical event type."""
    t = canonical_event_type(F.col("eventType"))
    return (events.distinct()
            .where(F.col("driverId").isNotNull())
            .select("driverId", t.alias("eventType"))
            .where(F.col("eventType").isNotNull())
            .groupBy("driverId", "eventType").agg(F.count(F.lit(1)).alias("n")))


def plausible_miles(timesheets: DataFrame, low: int = 0, high: int = 10000) -> DataFrame:
    """Per driver, the sum of miles over distinct entries with plausible miles."""
    return (timesheets.distinct()
            .where(F.col("driverId").isNotNull() & F.col("miles_logged").between(low, high))
            .groupBy("driverId").agg(F.sum("miles_logged").cast("bigint").alias("miles")))


def dangerous_counts(events: DataFrame) -> DataFrame:
    """Distinct dangerous events per driver."""
    return (events.distinct()
            .where(F.col("driverId").isNotNull() & is_dangerous(F.col("eventType")))
            .groupBy("driverId").agg(F.count(F.lit(1)).alias("dangerous")))


def incident_rate(roster: DataFrame, events: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Dangerous events per thousand plausible miles, per roster driver with miles."""
    return (roster_ids(roster)
            .join(plausible_miles(timesheets).where(F.col("miles") > 0), "driverId")
            .join(dangerous_counts(events), "driverId", "left")
            .select("driverId",
                    F.coalesce(F.col("dangerous"), F.lit(0)).cast("bigint").alias("dangerous"),
                    "miles")
            .withColumn("rate", F.lit(1000.0) * F.col("dangerous") / F.col("miles")))


def top_risk(roster: DataFrame, events: DataFrame, timesheets: DataFrame,
             n: int = 20, min_miles: int = 5000) -> DataFrame:
    """The ``n`` drivers with the highest rate among those with at least ``min_miles``.

    The ordered limit runs as a top-k, so only ``n`` rows per task reach the
    final ranking; names are joined to those ``n`` rows only.
    """
    top = (incident_rate(roster, events, timesheets)
           .where(F.col("miles") >= min_miles)
           .orderBy(F.col("rate").desc(), F.col("driverId").asc())
           .limit(n))
    names = roster.groupBy("driverId").agg(F.max(strip_ws(F.col("name"))).alias("name"))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("rate").desc(), F.col("driverId").asc())).cast("int"))
    return (ranked.join(names, "driverId", "left")
            .select("rank", "driverId", "name", "dangerous", "miles", "rate"))


def route_summary(events: DataFrame) -> DataFrame:
    """Per normalised route: events, dangerous events, distinct drivers and trucks."""
    return (events.distinct()
            .withColumn("route", route_key(F.col("routeName")))
            .where(F.col("route").isNotNull())
            .groupBy("route")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(is_dangerous(F.col("eventType")), 1)).alias("dangerous"),
                 F.countDistinct("driverId").alias("drivers"),
                 F.countDistinct("truckId").alias("trucks")))


def truck_activity(events: DataFrame) -> DataFrame:
    """Per truck: distinct events, distinct drivers, first and last event time."""
    return (events.distinct()
            .where(F.col("truckId").isNotNull())
            .groupBy("truckId")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("driverId").alias("drivers"),
                 F.min("eventTime").alias("first_event"),
                 F.max("eventTime").alias("last_event")))


def hourly_profile(events: DataFrame) -> DataFrame:
    """Distinct events per UTC hour of the day and canonical event type."""
    spark = events.sparkSession
    return (events.distinct()
            .where(F.col("eventTime").isNotNull())
            .select(utc_hour(spark, F.col("eventTime")).alias("hour"),
                    canonical_event_type(F.col("eventType")).alias("eventType"))
            .where(F.col("eventType").isNotNull())
            .groupBy("hour", "eventType").agg(F.count(F.lit(1)).alias("n")))


def daily_activity(events: DataFrame) -> DataFrame:
    """Per UTC day over the given rows (copies counted once): events, dangerous
    events, and distinct drivers and trucks."""
    spark = events.sparkSession
    return (events.distinct()
            .where(F.col("eventTime").isNotNull())
            .withColumn("day", utc_date(spark, F.col("eventTime")))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(is_dangerous(F.col("eventType")), 1)).alias("dangerous"),
                 F.countDistinct("driverId").alias("drivers"),
                 F.countDistinct("truckId").alias("trucks")))


def valid_position(lat: Column, lon: Column) -> Column:
    """Both coordinates present, on the globe, and not the (0, 0) placeholder."""
    return (lat.isNotNull() & lon.isNotNull() & lat.between(-90, 90) & lon.between(-180, 180)
            & ~((lat == 0) & (lon == 0)))


def grid_hotspots(events: DataFrame, n: int = 25, cells_per_degree: int = 10) -> DataFrame:
    """The ``n`` map cells with most distinct dangerous events, ranked (a top-k)."""
    lat, lon = F.col("latitudeColumn"), F.col("longitudeColumn")
    cells = (events.distinct()
             .where(is_dangerous(F.col("eventType")) & valid_position(lat, lon))
             .select(F.floor(lat * cells_per_degree).cast("bigint").alias("lat_cell"),
                     F.floor(lon * cells_per_degree).cast("bigint").alias("lon_cell"))
             .groupBy("lat_cell", "lon_cell").agg(F.count(F.lit(1)).alias("n")))
    order = [F.col("n").desc(), F.col("lat_cell").asc(), F.col("lon_cell").asc()]
    return (cells.orderBy(*order).limit(n)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "lat_cell", "lon_cell", "n"))


def orphan_events(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Per driver id missing from the roster: its events and first and last event time."""
    return (events.where(F.col("driverId").isNotNull())
            .groupBy("driverId")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.min("eventTime").alias("first_time"), F.max("eventTime").alias("last_time"))
            .join(roster_ids(roster), "driverId", "left_anti"))


def name_mismatch(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Per roster driver with typed names: distinct spellings and rows whose name
    differs from the roster's once case and spacing are ignored."""
    names = roster.groupBy("driverId").agg(F.max(F.col("name")).alias("__roster_name"))
    typed = events.where(F.col("driverId").isNotNull() & F.col("driverName").isNotNull()) \
        .groupBy("driverId", "driverName").agg(F.count(F.lit(1)).alias("__n"))
    joined = typed.join(names, "driverId")
    differs = (F.col("__roster_name").isNull()
               | (comparable_name(F.col("driverName")) != comparable_name(F.col("__roster_name"))))
    return (joined.groupBy("driverId")
            .agg(F.max(strip_ws(F.col("__roster_name"))).alias("roster_name"),
                 F.count(F.lit(1)).alias("spellings"),
                 F.coalesce(F.sum(F.when(differs, F.col("__n"))), F.lit(0)).alias("mismatches")))


def duplicate_keys(events: DataFrame) -> DataFrame:
    """Row keys held by more than one row, with their row and distinct-version counts."""
    keyed = with_row_key(events).where(F.col("rowkeyid").isNotNull())
    per_version = keyed.groupBy(*events.columns, "rowkeyid").agg(F.count(F.lit(1)).alias("__n"))
    return (per_version.groupBy("rowkeyid")
            .agg(F.sum("__n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_rows") > 1))


def dedup_events(events: DataFrame, key: str = "eventId") -> DataFrame:
    """Distinct rows with ``conflict``: true when their id has several distinct rows.

    The version count per id is a partial aggregate joined back to the rows,
    so an id with many versions does not gather all of them in one task.
    """
    distinct = events.distinct()
    versions = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("__versions"))
    return (distinct.join(versions, key)
            .select(*events.columns, (F.col("__versions") > 1).alias("conflict")))


def validate_events(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Every event with ``reason``: the first rule it breaks before keyed loading, NULL if none."""
    known = roster_ids(roster).withColumn("__known", F.lit(True))
    e = events.join(known, "driverId", "left")
    lat, lon = F.col("latitudeColumn"), F.col("longitudeColumn")
    bad_position = ((lat.isNotNull() & ~lat.between(-90, 90))
                    | (lon.isNotNull() & ~lon.between(-180, 180))
                    | ((lat == 0) & (lon == 0)))
    reason = (F.when(F.col("driverId").isNull() | F.col("truckId").isNull() | F.col("eventTime").isNull(),
                     "null_key")
              .when(F.col("__known").isNull(), "unknown_driver")
              .when(bad_position, "bad_position")
              .when(canonical_event_type(F.col("eventType")).isNull(), "bad_type"))
    return e.select(*events.columns, reason.alias("reason"))


def approx_drivers_per_route(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct drivers per route with a HyperLogLog++ sketch.

    Each map task keeps one small sketch per route and only sketches are
    shuffled, so memory stays bounded however many drivers a route has.
    """
    return (events.withColumn("route", route_key(F.col("routeName")))
            .where(F.col("route").isNotNull() & F.col("driverId").isNotNull())
            .groupBy("route")
            .agg(F.approx_count_distinct("driverId", rsd).cast("double").alias("drivers")))


def approx_hours_percentiles(timesheets: DataFrame, roster: DataFrame, weeks: int = 13,
                             accuracy: int = 10000) -> DataFrame:
    """Entries and approximate median and 90th percentile of hours per week and wage plan.

    ``percentile_approx`` keeps a mergeable quantile summary per group; its
    rank error is at most ``entries / accuracy``.
    """
    plans = roster.groupBy("driverId").agg(F.max("wage_plan").alias("wage_plan"))
    rows = (timesheets.where(F.col("week").between(1, weeks) & F.col("hours_logged").between(0, 168))
            .join(plans, "driverId"))
    return (rows.groupBy("week", "wage_plan")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.percentile_approx("hours_logged", [0.5, 0.9], accuracy).alias("__q"))
            .select("week", "wage_plan", "entries",
                    F.col("__q")[0].cast("int").alias("p50"), F.col("__q")[1].cast("int").alias("p90")))


def uniform_from_hash(columns: list[Column], seed: int) -> Column:
    """A number in [0, 1) fixed by the row's content and the seed.

    Unlike ``rand``, it does not depend on how rows are partitioned, so the
    same input and seed always keep the same rows.
    """
    h = F.xxhash64(*columns, F.lit(seed))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def stratified_sample(events: DataFrame, dangerous_fraction: float = 0.1,
                      normal_fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Distinct events with a recognised type, each kept independently with the
    fraction of its stratum."""
    t = canonical_event_type(F.col("eventType"))
    p = F.when(t == F.lit("Normal"), F.lit(normal_fraction)).otherwise(F.lit(dangerous_fraction))
    distinct = events.distinct()
    return (distinct.where(t.isNotNull())
            .where(uniform_from_hash([F.col(c) for c in events.columns], seed) < p)
            .select(*events.columns))


def weekly_risk(roster: DataFrame, events: DataFrame, timesheets: DataFrame,
                span_start_epoch: int, weeks: int = 13) -> DataFrame:
    """Per roster driver and week of the span: dangerous events (copies once), plausible
    miles logged for that week, and dangerous events per thousand miles.

    Only (driver, week) pairs with miles above 0 appear.  Weeks of events are
    counted from ``span_start_epoch`` (seconds), seven days each.
    """
    week_of_event = (F.floor((F.unix_seconds("eventTime") - F.lit(span_start_epoch)) / F.lit(7 * 86400)) + 1)
    danger = (events.distinct()
              .where(F.col("driverId").isNotNull() & F.col("eventTime").isNotNull() & is_dangerous(F.col("eventType")))
              .select("driverId", week_of_event.cast("int").alias("week"))
              .where(F.col("week").between(1, weeks))
              .groupBy("driverId", "week").agg(F.count(F.lit(1)).alias("dangerous")))
    miles = (timesheets.distinct()
             .where(F.col("driverId").isNotNull() & F.col("week").between(1, weeks)
                    & F.col("miles_logged").between(0, 10000))
             .groupBy("driverId", "week").agg(F.sum("miles_logged").cast("bigint").alias("miles"))
             .where(F.col("miles") > 0))
    return (roster_ids(roster).join(miles, "driverId")
            .join(danger, ["driverId", "week"], "left")
            .select("driverId", "week",
                    F.coalesce(F.col("dangerous"), F.lit(0)).cast("bigint").alias("dangerous"), "miles")
            .withColumn("rate", F.lit(1000.0) * F.col("dangerous") / F.col("miles")))


def version_differences(batch: DataFrame, topic: DataFrame) -> DataFrame:
    """Event ids whose sets of versions differ between a batch and the topic.

    A version is a distinct combination of the event columns, with its time cut to
    milliseconds and empty text as NULL, so copies and retries count once.  One
    shuffle on all columns finds the versions; only their counts travel by event.
    """
    def versions(rows: DataFrame, in_batch: bool) -> DataFrame:
        plain = {f.name: F.nullif(F.col(f.name), F.lit("")) for f in rows.schema.fields
                 if f.dataType.typeName() == "string" and f.name in EVENT_COLUMNS}
        time = F.date_trunc("millisecond", "eventTime")
        return rows.withColumns({**plain, "eventTime": time}).select(
            *EVENT_COLUMNS, F.lit(in_batch).alias("in_batch"), F.lit(not in_batch).alias("in_topic"))

    sides = (versions(batch, True).unionByName(versions(topic, False)).groupBy(*EVENT_COLUMNS)
             .agg(F.max("in_batch").alias("in_batch"), F.max("in_topic").alias("in_topic")))
    counts = sides.groupBy("eventId").agg(
        F.count_if("in_batch").alias("batch_versions"), F.count_if("in_topic").alias("topic_versions"),
        F.min(F.col("in_batch") & F.col("in_topic")).alias("agree"))
    status = (F.when(F.col("topic_versions") == 0, "missing_in_topic")
              .when(F.col("batch_versions") == 0, "missing_in_batch").otherwise("differs"))
    return counts.where(~F.col("agree")).select("eventId", status.alias("status"), "batch_versions", "topic_versions")


def overspeed_speeds(events: DataFrame, heartbeats: DataFrame, stretch_seconds: int = 24 * 3600) -> DataFrame:
    """Each distinct overspeed event with its truck's last heartbeat at or before it.

    A truck's time is cut into stretches, which are searched apart, so a busy truck
    is spread over tasks.  An event before the first heartbeat of its stretch takes
    the last one of an earlier stretch, from a table with one row per truck and stretch.
    """
    seen = (events.where(F.col("truckId").isNotNull() & F.col("eventTime").isNotNull()
                         & (canonical_event_type(F.col("eventType")) == "Overspeed"))
            .select("truckId", F.col("eventTime").alias("time"), "eventId").distinct())
    measured = heartbeats.select("truckId", F.col("heartbeat_time").alias("time"),
                                 F.struct("heartbeat_time", "speed_kmh").alias("heartbeat"))
    stretch = F.floor(F.unix_micros("time") / F.lit(1_000_000 * stretch_seconds))
    rows = seen.unionByName(measured, allowMissingColumns=True).withColumn("stretch", stretch)
    earlier = Window.partitionBy("truckId").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("truckId", "stretch").agg(F.max("heartbeat").alias("last"))
              .select("truckId", "stretch", F.last("last", ignorenulls=True).over(earlier).alias("before")))
    # At equal times the heartbeat comes first.
    inside = Window.partitionBy("truckId", "stretch").orderBy("time", F.col("heartbeat").isNull())
    found = (rows.withColumn("found", F.last("heartbeat", ignorenulls=True).over(
                inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .where(F.col("heartbeat").isNull()).join(before, ["truckId", "stretch"])
             .withColumn("found", F.coalesce("found", "before")))
    return found.select("eventId", "truckId", F.col("time").alias("eventTime"), "found.heartbeat_time", "found.speed_kmh")
