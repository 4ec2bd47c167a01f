"""Stream transformations over parsed driver-event records.

All are plain DataFrame transformations, valid on streaming and batch
frames alike; the stream jobs attach them to a topic source and a sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import canonical_event_type, is_dangerous
from fleetlake.functions.payload import PAYLOAD_FIELDS, decode_value, parse_event_payload
from fleetlake.functions.timefmt import utc_date
from fleetlake.sources.topic import EVENT_TOPIC, HEARTBEAT_TOPIC

# Records reaching the topic at most this long after the event count as on time.
ON_TIME_LIMIT = "INTERVAL 2 HOURS"


def decoded(records: DataFrame) -> DataFrame:
    """Only the payload, as text."""
    return records.select(decode_value(F.col("value")).alias("value"))


def parsed(records: DataFrame) -> DataFrame:
    """Records with ``reason`` and the ten typed event fields."""
    return parse_event_payload(records)


def valid_events(records: DataFrame) -> DataFrame:
    """Valid driver-event records: part, pos, msg_time and the ten typed fields."""
    return parsed(records).where(F.col("reason").isNull()).select("part", "pos", "msg_time", *PAYLOAD_FIELDS)


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that do not parse, with their raw payload and the first failing rule."""
    return parsed(records).where(F.col("reason").isNotNull()).select("part", "pos", "value", "reason")


def sorted_out(records: DataFrame) -> DataFrame:
    """All records parsed, with ``rejected``; only rejected ones keep their raw payload."""
    return parsed(records).select("part", "pos", "msg_time", *PAYLOAD_FIELDS,
                                  F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), "reason",
                                  F.col("reason").isNotNull().alias("rejected"))


# Truck id, epoch milliseconds and km/h.
HEARTBEAT = r"^([+-]?[0-9]+);([+-]?[0-9]+);speed=([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\z"


def heartbeat_records(records: DataFrame) -> DataFrame:
    """truckId, heartbeat_time, speed_kmh and when the record arrived (msg_time, part, pos);
    records of other topics or shapes are left out."""
    text = F.col("value").cast("string")
    part = lambda n: F.regexp_extract("text", HEARTBEAT, n)
    read = (records.where((F.col("topic") == HEARTBEAT_TOPIC) & text.rlike(HEARTBEAT))
            .select(text.alias("text"), F.struct("msg_time", "part", "pos").alias("arrived"))
            .select(part(1).try_cast("bigint").alias("truckId"),
                    F.timestamp_micros(F.try_multiply(part(2).try_cast("bigint"), F.lit(1000))).alias("heartbeat_time"),
                    part(3).cast("double").alias("speed_kmh"), "arrived"))
    return read.where(F.col("truckId").isNotNull() & F.col("heartbeat_time").isNotNull())


def heartbeats(records: DataFrame) -> DataFrame:
    """One row per truck and measuring time: truckId, heartbeat_time and speed_kmh.  Of
    several heartbeats for one time, the last to arrive counts."""
    return (heartbeat_records(records).groupBy("truckId", "heartbeat_time")
            .agg(F.max_by("speed_kmh", "arrived").alias("speed_kmh")))


def truck_status(records: DataFrame) -> DataFrame:
    """Per truck its newest position and its newest heartbeat among ``records``.

    Each is one struct that begins with its time and arrival, so the greater of two is
    the newer and partial results combine in any order.
    """
    latitude, longitude = F.col("latitudeColumn"), F.col("longitudeColumn")
    located = (latitude.between(-90, 90) & longitude.between(-180, 180) & ~((latitude == 0) & (longitude == 0)))
    events = valid_events(records.where(F.col("topic") == EVENT_TOPIC))
    positions = events.where(F.col("truckId").isNotNull() & F.col("eventTime").isNotNull() & located).select(
        "truckId", F.struct(F.col("eventTime").alias("position_time"), "msg_time", "part", "pos", latitude.alias("latitude"),
                            longitude.alias("longitude"), "driverId").alias("position"))
    speeds = heartbeat_records(records).select("truckId", F.struct("heartbeat_time", "arrived", "speed_kmh").alias("heartbeat"))
    return newest_status(positions.unionByName(speeds, allowMissingColumns=True))


def newest_status(partial: DataFrame) -> DataFrame:
    return partial.groupBy("truckId").agg(F.max("position").alias("position"), F.max("heartbeat").alias("heartbeat"))


def unsafe_periods(reviews: DataFrame) -> DataFrame:
    """When each driver's verdict in force was unsafe: driverId, review_id, since and until
    (exclusive, NULL if still so).  A verdict holds from its review to the next one."""
    following = Window.partitionBy("driverId").orderBy("reviewed_at", "review_id")
    return (reviews.where(F.col("verdict").isNotNull())
            .select("driverId", "review_id", "verdict", F.col("reviewed_at").alias("since"),
                    F.lead("reviewed_at").over(following).alias("until"))
            .where(F.col("verdict") == "unsafe").drop("verdict"))


def unsafe_alerts(events: DataFrame, periods: DataFrame) -> DataFrame:
    """One alert per driver and event that was reported dangerous while the driver's verdict
    was unsafe, from the first such record to arrive."""
    inside = ((F.col("msg_time") >= F.col("since")) & (F.col("until").isNull() | (F.col("msg_time") < F.col("until"))))
    alerts = (events.where(is_dangerous(F.col("eventType"))).join(periods, "driverId").where(inside)
              .select("driverId", "eventId", F.struct("msg_time", "part", "pos", "eventTime", "eventType", "review_id").alias("alert")))
    return first_alerts(alerts)


def first_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("driverId", "eventId").agg(F.min("alert").alias("alert"))


def is_on_time(event_time: str = "eventTime", msg_time: str = "msg_time") -> Column:
    """True when the record reached the topic at most two hours after the event."""
    return F.col(msg_time) <= F.col(event_time) + F.expr(ON_TIME_LIMIT)


def on_time_events(events: DataFrame) -> DataFrame:
    """Events with a time that reached the topic on time."""
    return events.where(F.col("eventTime").isNotNull() & is_on_time())


def late_events(events: DataFrame) -> DataFrame:
    """Valid events reaching the topic more than two hours after they happened."""
    lateness = F.floor((F.unix_micros("msg_time") - F.unix_micros("eventTime")) / F.lit(1_000_000))
    return (events.where(F.col("eventTime").isNotNull() & ~is_on_time())
            .select("part", "pos", "eventId", "driverId", "eventTime", "msg_time",
                    lateness.cast("bigint").alias("lateness_seconds")))


def windowed_type_counts(events: DataFrame) -> DataFrame:
    """On-time events per UTC hour window of event time and canonical event type."""
    t = canonical_event_type(F.col("eventType"))
    return (on_time_events(events).where(t.isNotNull())
            .withColumn("eventType", t)
            .groupBy(F.window("eventTime", "1 hour"), "eventType")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "eventType", "n"))


def driver_sketches(events: DataFrame, precision: int = 13) -> DataFrame:
    """A HyperLogLog sketch of the drivers in each UTC hour of event time."""
    return (on_time_events(events).where(F.col("driverId").isNotNull())
            .groupBy(F.window("eventTime", "1 hour"))
            .agg(F.hll_sketch_agg("driverId", precision).alias("sketch"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "sketch"))


def estimated_drivers(sketches: DataFrame) -> DataFrame:
    """Estimated distinct drivers per window, over all sketches of it."""
    return (sketches.groupBy("window_start", "window_end")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("drivers")))


def driver_counts(events: DataFrame) -> DataFrame:
    """Events and dangerous events per driver."""
    return (events.where(F.col("driverId").isNotNull())
            .groupBy("driverId")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(is_dangerous(F.col("eventType")), 1)).alias("dangerous")))


def summed(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Partial counts of several micro-batches added up per key."""
    return rows.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def payload_error_counts(records: DataFrame) -> DataFrame:
    """Rejected records counted by the first rule they break."""
    return rejected_records(records).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def earliest_copies(records: DataFrame) -> DataFrame:
    """Per (key, value), the copy with the smallest (msg_time, part, pos)."""
    return (records.where(F.col("value").isNotNull())
            .groupBy("key", "value")
            .agg(F.min(F.struct("msg_time", "part", "pos")).alias("__first"))
            .select(F.col("__first.msg_time").alias("msg_time"), F.col("__first.part").alias("part"),
                    F.col("__first.pos").alias("pos"), "key", "value"))


def archive_lines_by_day(records: DataFrame) -> DataFrame:
    """Archive lines (part, pos, decoded payload) with the UTC day of broker time."""
    spark = records.sparkSession
    return records.select(utc_date(spark, F.col("msg_time")).alias("day"), "part", "pos",
                          decode_value(F.col("value")).alias("value"))


def offset_audit(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, records, missing offsets, NULL payloads, time range.

    Offsets are unique per partition, so missing offsets are the range size
    minus the record count.
    """
    return (records.groupBy("topic", "part")
            .agg(F.min("pos").alias("min_pos"), F.max("pos").alias("max_pos"),
                 F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
                 F.min("msg_time").alias("first_time"), F.max("msg_time").alias("last_time"))
            .select("topic", "part", "min_pos", "max_pos", "records",
                    (F.col("max_pos") - F.col("min_pos") + 1 - F.col("records")).alias("gaps"),
                    "null_values", "first_time", "last_time"))
