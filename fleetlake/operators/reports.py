"""Driver and timesheet reports: the roster-to-timesheet join and its totals.

Totals are taken before the join (eager aggregation): the timesheets are
summed per driver first, with map-side partial sums, so the shuffle carries
one row per driver and map task instead of every log entry, and a driver
with a huge number of entries cannot overload one task.  The roster side is
then joined to one row per driver and summed once more by id and name, which
keeps the result equal to summing after the join even when a roster row is
repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.columns import is_dangerous, strip_ws

DEFAULT_MEASURES = (("hours_logged", "HOURS_LOGGED"), ("miles_logged", "MILES_LOGGED"))

# First Monday of the thirteen-week timesheet span, and the span length.
SPAN_START = dt.date(2026, 1, 5)
SPAN_WEEKS = 13


def join_activity(entities: DataFrame, facts: DataFrame, on: str = "driverId",
                  labels: Sequence[str] = ("name",),
                  measures: Sequence[str] = ("hours_logged", "miles_logged")) -> DataFrame:
    """Left outer equi-join of entities to facts; facts with a NULL or unknown key drop out."""
    e = entities.select(on, *labels)
    f = facts.where(F.col(on).isNotNull()).select(on, *measures)
    return e.join(f, on, "left").select(on, *labels, *measures)


def totals_by_entity(entities: DataFrame, facts: DataFrame, on: str = "driverId",
                     labels: Sequence[str] = ("name",),
                     measures: Sequence[tuple[str, str]] = DEFAULT_MEASURES) -> DataFrame:
    """Sum each measure per entity over the left join of entities to facts.

    NULL measures are skipped and a total with nothing to sum is NULL, never
    0.  A repeated entity row multiplies its entity's totals.
    """
    partial = (facts.where(F.col(on).isNotNull())
               .groupBy(on)
               .agg(*[F.sum(src).alias(f"__sum_{i}") for i, (src, _) in enumerate(measures)]))
    joined = entities.select(on, *labels).join(partial, on, "left")
    return (joined.groupBy(on, *labels)
            .agg(*[F.sum(f"__sum_{i}").cast("bigint").alias(out) for i, (_, out) in enumerate(measures)]))


def driver_totals(roster: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Hours and miles logged per roster driver (id and name)."""
    return totals_by_entity(roster, timesheets)


def driver_totals_dedup(roster: DataFrame, timesheets: DataFrame) -> DataFrame:
    """As ``driver_totals``, with rows equal in every column counted once on each side."""
    return totals_by_entity(roster.distinct(), timesheets.distinct())


def preview(df: DataFrame, n: int = 20, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows; ordered when ``order_by`` is given, so it repeats.

    Spark plans an ordered limit as a top-k: each task keeps its best ``n``
    rows and only those reach the final merge.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def report_preview(totals: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` totals rows by driver id, then name with NULL first."""
    return preview(totals, n, [F.col("driverId").asc(), F.col("name").asc_nulls_first()])


def weekly_driver_totals(timesheets: DataFrame) -> DataFrame:
    """Entries, hours and miles per driver and week, reloaded copies counted once."""
    return (timesheets.distinct()
            .where(F.col("driverId").isNotNull() & F.col("week").isNotNull())
            .groupBy("driverId", "week")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.sum("hours_logged").cast("bigint").alias("hours"),
                 F.sum("miles_logged").cast("bigint").alias("miles")))


def weekly_pay(roster: DataFrame, timesheets: DataFrame, rates: DataFrame) -> DataFrame:
    """What each roster driver's plausible hours or miles of a week are worth under the driver's wage plan.

    Reloaded copies count once.  Hours outside 0 to 168 and miles outside 0 to
    10,000 an entry are left out; with nothing left, or a plan that pays
    neither, quantity and pay are NULL.  A plan's latest rate holds for all weeks.
    """
    logged = (timesheets.distinct().where(F.col("driverId").isNotNull() & F.col("week").between(1, 13))
              .groupBy("driverId", "week")
              .agg(F.sum(F.when(F.col("hours_logged").between(0, 168), F.col("hours_logged"))).alias("hours"),
                   F.sum(F.when(F.col("miles_logged").between(0, 10_000), F.col("miles_logged"))).alias("miles")))
    current = rates.groupBy("wage_plan").agg(F.max_by("rate_cents", "rate_id").alias("rate_cents"))
    quantity = F.when(F.col("wage_plan") == "hours", F.col("hours")).when(F.col("wage_plan") == "miles", F.col("miles"))
    return (roster.select("driverId", "wage_plan").distinct().join(logged, "driverId").join(current, "wage_plan", "left")
            .select("driverId", "week", "wage_plan", quantity.alias("quantity"),
                    (quantity * F.col("rate_cents")).cast("bigint").alias("pay_cents")))


def plausible(column: str, most: int) -> Column:
    """A logged quantity, NULL where it is negative or above ``most``."""
    return F.when(F.col(column).between(0, most), F.col(column))


def activity_audit(timesheets: DataFrame, events: DataFrame, span_start: dt.date = SPAN_START, weeks: int = SPAN_WEEKS) -> DataFrame:
    """Per driver and week, recorded driving beside logged hours and miles, and which of the
    two is missing.  Copies of timesheet rows, and events with one id, count once."""
    day = F.floor((F.unix_micros("eventTime") - F.unix_micros(week_end(F.lit(0), span_start))) / F.lit(86_400_000_000))
    driven = (events.where(F.col("driverId").isNotNull()).select("driverId", "eventId", day.alias("day"))
              .withColumn("week", (F.floor(F.col("day") / 7) + 1).cast("int")).where(F.col("week").between(1, weeks))
              .groupBy("driverId", "week").agg(F.count_distinct("eventId").alias("events"), F.count_distinct("day").alias("active_days")))
    logged = (timesheets.distinct().where(F.col("driverId").isNotNull() & F.col("week").between(1, weeks))
              .groupBy("driverId", "week").agg(F.sum(plausible("hours_logged", 168)).alias("hours"),
                                               F.sum(plausible("miles_logged", 10_000)).alias("miles")))
    measures = ("events", "active_days", "hours", "miles")
    both = driven.join(logged, ["driverId", "week"], "full").select(
        "driverId", "week", *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in measures])
    status = (F.when(F.col("events") == 0, "no_driving")
              .when((F.col("hours") == 0) & (F.col("miles") == 0), "nothing_logged").otherwise("both"))
    return both.where(F.greatest(*measures) > 0).withColumn("status", status)


def history_before_reviews(reviews: DataFrame, events: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Training rows for review verdicts, free of knowledge from after the review.

    Only what had arrived before ``reviewed_at`` counts, whatever time it is about.  An
    event counts from its first arrival, so a driver's records are reduced to one row per
    event before they meet the reviews.
    """
    decided = reviews.where(F.col("verdict").isNotNull())
    times = decided.select("review_id", "driverId", "reviewed_at")

    def before(history: DataFrame, since: str, *measures: Column) -> DataFrame:
        return times.join(history, "driverId").where(F.col(since) < F.col("reviewed_at")).groupBy("review_id").agg(*measures)

    arrivals = events.where(F.col("driverId").isNotNull()).groupBy("driverId", "eventId").agg(
        F.min("msg_time").alias("known"), F.min(F.when(is_dangerous(F.col("eventType")), F.col("msg_time"))).alias("known_dangerous"))
    driving = before(arrivals, "known", F.count(F.lit(1)).alias("events"),
                     F.count_if(F.col("known_dangerous") < F.col("reviewed_at")).alias("dangerous"))
    logged = before(timesheets.distinct(), "submitted_at", F.sum(plausible("hours_logged", 168)).alias("hours"),
                    F.sum(plausible("miles_logged", 10_000)).alias("miles"))
    unsafe = reviews.where(F.col("verdict") == "unsafe").select("driverId", F.col("reviewed_at").alias("earlier"))
    prior = before(unsafe, "earlier", F.count(F.lit(1)).alias("prior_unsafe"))
    joined = decided.join(driving, "review_id", "left").join(logged, "review_id", "left").join(prior, "review_id", "left")
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return joined.select("review_id", "driverId", "reviewed_at", "verdict", none("events"), none("dangerous"), "hours", "miles", none("prior_unsafe"))


def week_end(week: Column, span_start: dt.date = SPAN_START) -> Column:
    """The exclusive end of week ``week`` (1-based) as a UTC instant."""
    start = int(dt.datetime(span_start.year, span_start.month, span_start.day,
                            tzinfo=dt.timezone.utc).timestamp())
    return F.timestamp_seconds(F.lit(start) + week.cast("bigint") * F.lit(7 * 86400))


def late_submissions(timesheets: DataFrame, grace_days: int = 7,
                     span_start: dt.date = SPAN_START, weeks: int = SPAN_WEEKS) -> DataFrame:
    """Entries sent more than ``grace_days`` after the end of the week they cover."""
    end = week_end(F.col("week"), span_start)
    late_us = F.unix_micros(F.col("submitted_at")) - F.unix_micros(end)
    return (timesheets
            .where(F.col("week").between(1, weeks))
            .withColumn("__late_us", late_us)
            .where(F.col("__late_us") > F.lit(grace_days * 86400 * 1_000_000))
            .select("driverId", "week", "submitted_at",
                    F.floor(F.col("__late_us") / F.lit(86400 * 1_000_000)).cast("int").alias("days_late")))


def roster_ids(roster: DataFrame) -> DataFrame:
    """Distinct roster driver ids, for membership tests by join."""
    return roster.select("driverId").where(F.col("driverId").isNotNull()).distinct()


def validate_timesheets(timesheets: DataFrame, roster: DataFrame, weeks: int = SPAN_WEEKS,
                        max_hours: int = 168, max_miles: int = 10000) -> DataFrame:
    """Every timesheet row with ``reason``: the first rule it breaks, NULL if none."""
    known = roster_ids(roster).withColumn("__known", F.lit(True))
    t = timesheets.join(known, "driverId", "left")
    h, m = F.col("hours_logged"), F.col("miles_logged")
    reason = (F.when(F.col("driverId").isNull(), "missing_driver")
              .when(F.col("__known").isNull(), "unknown_driver")
              .when(F.col("week").isNull() | ~F.col("week").between(1, weeks), "bad_week")
              .when(h.isNotNull() & ~h.between(0, max_hours), "bad_hours")
              .when(m.isNotNull() & ~m.between(0, max_miles), "bad_miles"))
    return t.select(*timesheets.columns, reason.alias("reason"))


def orphan_timesheets(timesheets: DataFrame, roster: DataFrame) -> DataFrame:
    """Per driver id missing from the roster: its rows and first and last week."""
    return (timesheets.where(F.col("driverId").isNotNull())
            .groupBy("driverId")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min("week").alias("first_week"), F.max("week").alias("last_week"))
            .join(roster_ids(roster), "driverId", "left_anti"))


def roster_dedup(roster: DataFrame) -> DataFrame:
    """One row per driver: reloaded copies collapsed, the name trimmed, and the copy count.

    Copies of one driver id are equal, so taking each column's maximum picks
    the stored value deterministically.
    """
    return (roster.groupBy("driverId")
            .agg(F.max(strip_ws(F.col("name"))).alias("name"),
                 F.max("location").alias("location"),
                 F.max("certified").alias("certified"),
                 F.max("wage_plan").alias("wage_plan"),
                 F.count(F.lit(1)).alias("copies")))


def latest_review(reviews: DataFrame, roster: DataFrame) -> DataFrame:
    """Each reviewed driver's review count and latest non-NULL verdict, with the roster name."""
    order = F.when(F.col("verdict").isNotNull(), F.struct("reviewed_at", "review_id"))
    latest = (reviews.groupBy("driverId")
              .agg(F.count(F.lit(1)).alias("reviews"),
                   F.max_by(F.struct("verdict", "reviewed_at"), order).alias("__latest")))
    names = roster.groupBy("driverId").agg(F.max(strip_ws(F.col("name"))).alias("name"))
    return (latest.join(names, "driverId", "left")
            .select("driverId", "name", "reviews",
                    F.col("__latest.verdict").alias("verdict"),
                    F.col("__latest.reviewed_at").alias("reviewed_at")))


def median_from_counts(counts: DataFrame, group: str, value: str, n: str = "n") -> DataFrame:
    """Exact median per group from (group, value, count) rows.

    ``percentile`` with a frequency column keeps one count per distinct value
    in its buffer and merges buffers map-side, so a group with very many
    entries costs only its number of distinct values.  For an even total it
    averages the two middle values.
    """
    return counts.groupBy(group).agg(F.percentile(F.col(value), 0.5, F.col(n)).alias("median"))


def hours_outliers(timesheets: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Entries whose hours lie more than ``threshold`` median absolute deviations
    from the driver's median hours (drivers with a MAD of 0 flag nothing)."""
    rows = (timesheets.where(F.col("driverId").isNotNull() & F.col("hours_logged").isNotNull())
            .select("driverId", "week", "hours_logged"))
    counts = rows.groupBy("driverId", "hours_logged").agg(F.count(F.lit(1)).alias("n"))
    med = median_from_counts(counts, "driverId", "hours_logged").withColumnRenamed("median", "med")
    deviations = (counts.join(med, "driverId")
                  .withColumn("dev", F.abs(F.col("hours_logged") - F.col("med")))
                  .groupBy("driverId", "dev").agg(F.sum("n").alias("n")))
    mad = median_from_counts(deviations, "driverId", "dev").withColumnRenamed("median", "mad")
    stats = med.join(mad, "driverId")
    return (rows.join(stats, "driverId")
            .where((F.col("mad") > 0) & (F.abs(F.col("hours_logged") - F.col("med")) > threshold * F.col("mad")))
            .select("driverId", "week", "hours_logged", "med", "mad"))
