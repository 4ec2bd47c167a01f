"""Stream jobs over the driver-event topic.

Each job subscribes to the topic records stored in ``folder`` (a Parquet
replay of the topic; ``sources.topic.read_topic`` is the Kafka equivalent),
runs its query until it has caught up, and returns its output read back.
Checkpoints and outputs go to a new folder under the shared scratch root
unless ``work`` is given; running a job again on the same ``work`` folder
resumes from its checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.payload import PAYLOAD_FIELDS, event_payload
from fleetlake.operators.events import overspeed_speeds, version_differences, with_row_key
from fleetlake.operators.keyed import BATCH, ColumnSpec, KeyedTable, TableMapping
from fleetlake.operators.reports import history_before_reviews
from fleetlake.operators.sequences import sessionize
from fleetlake.plans.keyed_jobs import route_match, with_corrections
from fleetlake.plans.warehouse_jobs import warehouse_load_report
from fleetlake.session import scratch_path
from fleetlake.sources import fs, tables
from fleetlake.sources.csv import read_csv
from fleetlake.sources.topic import EVENT_TOPIC, ENVELOPE_SCHEMA, read_topic_files, store_messages
from fleetlake.streaming import events as sev
from fleetlake.streaming.sinks import (append_files, archive_json, epoch_writer, finish, read_epochs, start,
                                       to_epoch_table)

VALID_SCHEMA = ("part int, pos bigint, msg_time timestamp, eventId bigint, driverId bigint, "
                "driverName string, eventTime timestamp, eventType string, latitudeColumn double, "
                "longitudeColumn double, routeId bigint, routeName string, truckId bigint")
PARSED_SCHEMA = f"{VALID_SCHEMA}, value binary, reason string, rejected boolean"


def read_quarantine(spark: SparkSession, work: str) -> DataFrame:
    """Records a parse job rejected, with their raw payload and reason."""
    parsed = read_epochs(spark, f"{work.rstrip('/')}/parsed", PARSED_SCHEMA)
    return parsed.where("rejected").select("part", "pos", "value", "reason")


def _work(spark: SparkSession, label: str, work: str | None) -> str:
    return (work or scratch_path(spark, label)).rstrip("/")


def _topic(spark: SparkSession, folder: str, starting: str = "earliest", positions: str | None = None) -> DataFrame:
    return read_topic_files(spark, folder, EVENT_TOPIC, starting=starting, positions=positions)


def topic_subscribe(spark: SparkSession, folder: str, starting: str = "earliest",
                    work: str | None = None) -> DataFrame:
    """The driver-event topic's records with their envelope columns."""
    w = _work(spark, "topic-subscribe", work)
    cols = ["topic", "part", "pos", "key", "value", "msg_time"]
    finish(append_files(_topic(spark, folder, starting, f"{w}/start").select(*cols), f"{w}/out", f"{w}/checkpoint"))
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{w}/out").select(*cols)


def stream_decode_value(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Each record's payload as text; everything else dropped."""
    w = _work(spark, "decode-value", work)
    finish(append_files(sev.decoded(_topic(spark, folder)), f"{w}/out", f"{w}/checkpoint"))
    return spark.read.schema("value string").parquet(f"{w}/out")


def archive_topic(spark: SparkSession, records: DataFrame, archive: str, checkpoint: str,
                  available_now: bool = True):
    """Append each record's payload as one JSON line ``{"value": ...}``, resuming from the checkpoint."""
    return archive_json(sev.decoded(records), archive, checkpoint, available_now)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """An archive of JSON lines read back as one ``value`` column (NULL for ``{}``)."""
    return spark.read.schema("value string").json(archive)


def stream_json_sink(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Payloads appended as JSON lines, read back."""
    w = _work(spark, "json-sink", work)
    finish(archive_topic(spark, _topic(spark, folder), f"{w}/archive", f"{w}/checkpoint"))
    return read_archive(spark, f"{w}/archive")


def topic_archive_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Archive the topic from the earliest offsets, then restart on the same
    checkpoint; the restart finds nothing new and adds nothing."""
    w = _work(spark, "topic-archive", work)
    for _ in range(2):
        finish(archive_topic(spark, _topic(spark, folder), f"{w}/archive", f"{w}/checkpoint"))
    return read_archive(spark, f"{w}/archive")


def stream_archive_by_day(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """JSON lines with part, pos and payload, in one folder per UTC day of broker time."""
    w = _work(spark, "archive-by-day", work)
    finish(archive_json(sev.archive_lines_by_day(_topic(spark, folder)), f"{w}/archive",
                        f"{w}/checkpoint", partition_by=["day"]))
    return (spark.read.schema("part int, pos bigint, value string, day date").json(f"{w}/archive")
            .select("day", "part", "pos", "value"))


def parse_topic(records: DataFrame, w: str, available_now: bool = True):
    """Store typed valid events and rejected records with reasons, each payload parsed once."""
    return to_epoch_table(records, f"{w}/parsed", f"{w}/checkpoint", sev.sorted_out, available_now, ["rejected"])


def stream_parse_payload(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Typed event rows from valid payloads; the rest goes to the quarantine."""
    w = _work(spark, "parse-payload", work)
    finish(parse_topic(_topic(spark, folder), w))
    parsed = read_epochs(spark, f"{w}/parsed", PARSED_SCHEMA)
    return parsed.where(~F.col("rejected")).select("part", "pos", "msg_time", *PAYLOAD_FIELDS)


def stream_payload_error_counts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Records that fail parsing, counted by the first rule they break."""
    w = _work(spark, "payload-errors", work)
    finish(to_epoch_table(_topic(spark, folder), f"{w}/counts", f"{w}/checkpoint", sev.payload_error_counts))
    return sev.summed(read_epochs(spark, f"{w}/counts", "reason string, n bigint"), ["reason"], ["n"])


def stream_dedup_messages(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Producer retries dropped: one record per (key, payload), the earliest by (msg_time, part, pos).

    Each micro-batch appends its earliest copy per pair; the read keeps the
    earliest over all micro-batches, so the answer does not depend on how the
    stream was cut or how far apart copies arrived.
    """
    w = _work(spark, "dedup-messages", work)
    finish(to_epoch_table(_topic(spark, folder), f"{w}/copies", f"{w}/checkpoint", sev.earliest_copies))
    stored = read_epochs(spark, f"{w}/copies", "msg_time timestamp, part int, pos bigint, key binary, value binary")
    return sev.earliest_copies(stored).select("part", "pos", "key", "value")


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return sev.valid_events(_topic(spark, folder))


def _per_batch(partial):
    """``partial`` of the valid events in a micro-batch of topic records."""
    return lambda records: partial(sev.valid_events(records))


def stream_windowed_type_counts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """On-time events per hour of event time and event type."""
    w = _work(spark, "windowed-type-counts", work)
    finish(to_epoch_table(_topic(spark, folder), f"{w}/counts", f"{w}/checkpoint", _per_batch(sev.windowed_type_counts)))
    rows = read_epochs(spark, f"{w}/counts",
                       "window_start timestamp, window_end timestamp, eventType string, n bigint")
    return sev.summed(rows, ["window_start", "window_end", "eventType"], ["n"])


def stream_late_events(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Side output of events reaching the topic more than two hours late."""
    w = _work(spark, "late-events", work)
    finish(append_files(sev.late_events(_valid(spark, folder)), f"{w}/late", f"{w}/checkpoint"))
    return spark.read.schema("part int, pos bigint, eventId bigint, driverId bigint, eventTime timestamp, "
                             "msg_time timestamp, lateness_seconds bigint").parquet(f"{w}/late")


def stream_driver_counts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Running counts of events and dangerous events per driver."""
    w = _work(spark, "driver-counts", work)
    finish(to_epoch_table(_topic(spark, folder), f"{w}/counts", f"{w}/checkpoint", _per_batch(sev.driver_counts)))
    rows = read_epochs(spark, f"{w}/counts", "driverId bigint, events bigint, dangerous bigint")
    return sev.summed(rows, ["driverId"], ["events", "dangerous"])


def stream_approx_distinct_drivers_per_hour(spark: SparkSession, folder: str,
                                            work: str | None = None) -> DataFrame:
    """Estimated distinct active drivers per UTC hour of event time from the topic stream."""
    w = _work(spark, "drivers-per-hour", work)
    finish(to_epoch_table(_topic(spark, folder), f"{w}/sketches", f"{w}/checkpoint", _per_batch(sev.driver_sketches)))
    return sev.estimated_drivers(read_epochs(
        spark, f"{w}/sketches", "window_start timestamp, window_end timestamp, sketch binary"))


def stream_session_windows(spark: SparkSession, folder: str, work: str | None = None,
                           gap_seconds: int = 30 * 60) -> DataFrame:
    """Driver sessions from the topic, closing after thirty minutes without events.

    Each micro-batch stores its distinct on-time events.  Sessions are cut when
    read, so the answer depends neither on the batching nor on the order in
    which events arrive, and a busy driver's events are spread over many tasks.
    """
    w = _work(spark, "session-windows", work)
    feed = _per_batch(lambda events: sev.on_time_events(events).where(F.col("driverId").isNotNull())
                      .select("driverId", "eventId", "eventTime").distinct())
    finish(to_epoch_table(_topic(spark, folder), f"{w}/events", f"{w}/checkpoint", feed))
    events = read_epochs(spark, f"{w}/events", "driverId bigint, eventId bigint, eventTime timestamp")
    return sessionize(events.select("driverId", "eventId", "eventTime").distinct(), "driverId",
                      F.col("eventTime"), gap_seconds)


STREAM_SEQUENCE = (("msg_time", "timestamp"), ("part", "int"), ("pos", "bigint"))


def stream_keyed_table(spark: SparkSession, path: str) -> KeyedTable:
    """A keyed event table whose cells are ordered by (msg_time, part, pos)."""
    return KeyedTable(spark, path, sequence=STREAM_SEQUENCE)


def upsert_topic(spark: SparkSession, records: DataFrame, table: KeyedTable, quarantine: str,
                 checkpoint: str, available_now: bool = True):
    """Upsert parsed events into a keyed table micro-batch by micro-batch.

    Micro-batch ``e`` becomes batch ``e + 1`` of the table; rows keep their
    (msg_time, part, pos), and reads take each cell from the last record in
    that order, so the table does not depend on batching or restarts.
    Records that do not parse, or lack a key part, go to the quarantine.
    """
    table.create()
    write = lambda batch, epoch: store_events(table, quarantine, batch, epoch)
    return start(records.writeStream.outputMode("append").foreachBatch(write), checkpoint, None, available_now)


def store_events(table: KeyedTable, quarantine: str, records: DataFrame, epoch: int) -> None:
    """Store one micro-batch of topic records in the keyed table and the quarantine."""
    # Parsed once per micro-batch; three writes read the cached result.
    p = sev.parsed(records).persist()
    try:
        good = p.where(F.col("reason").isNull())
        keyed = with_row_key(good.select("part", "pos", "msg_time", *PAYLOAD_FIELDS))
        table.write_batch(keyed, batch=epoch + 1, quarantine=True, mode="append")
        p.where(F.col("reason").isNotNull()).select("part", "pos", "value", "reason") \
            .write.mode("append").parquet(f"{quarantine}/epoch={epoch}")
    finally:
        p.unpersist()


def stream_keyed_upsert(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Upsert the topic's parsed events into a keyed table micro-batch by micro-batch; read it
    back."""
    w = _work(spark, "stream-keyed-upsert", work)
    table = stream_keyed_table(spark, f"{w}/table")
    finish(upsert_topic(spark, _topic(spark, folder), table, f"{w}/quarantine", f"{w}/checkpoint"))
    return table.scan()


# A key's route as last corrected.  ``corrected`` tells a route without correction
# from one whose cell was never written, since a NULL cell keeps its older value.
CORRECTED_ROUTES = TableMapping("rowkeyid", (ColumnSpec("routeName", "cf2", "routeName", "string"),
                                             ColumnSpec("correction_id", "cf2", "correction_id", "bigint"),
                                             ColumnSpec("corrected", "cf2", "corrected", "boolean")))


def corrected_routes(spark: SparkSession, work: str) -> KeyedTable:
    """The table of corrected routes that ``correct_topic_routes`` keeps under ``work``."""
    return KeyedTable(spark, f"{work}/routes", CORRECTED_ROUTES, key_parts=("rowkeyid",), sequence=(("epoch", "bigint"),))


def correct_topic_routes(spark: SparkSession, records: DataFrame, corrections: DataFrame, work: str,
                         available_now: bool = True):
    """Keep the routes of a stream-fed keyed event table corrected as corrections are issued.

    Topic records and corrections are one stream with one checkpoint, so no event
    can slip between the two.  Each micro-batch stores its events under their
    received route names and its corrections, and then writes the corrected route
    of every key that either of them concerns.  It is worked out from the received
    name and all corrections so far, whichever came first.
    """
    table, routes = stream_keyed_table(spark, f"{work}/table").create(), corrected_routes(spark, work).create()
    issued_columns = corrections.columns
    store_corrections = epoch_writer(f"{work}/corrections")

    def write(batch: DataFrame, epoch: int) -> None:
        store_events(table, f"{work}/quarantine", batch.where(F.col("topic").isNotNull()).drop(*issued_columns), epoch)
        issued = batch.where(F.col("correction_id").isNotNull()).select(*issued_columns)
        store_corrections(issued, epoch)
        names = issued.select(route_match(F.col("old_name")).alias("name")).distinct()
        stored = table.versions()
        received = stored.where(F.col(BATCH) == epoch + 1).select("rowkeyid")
        renamed = stored.join(names, route_match(F.col("routeName")) == F.col("name"), "left_semi").select("rowkeyid")
        current = with_corrections(table.state_of(received.unionByName(renamed)),
                                   read_epochs(batch.sparkSession, f"{work}/corrections", tables.CORRECTION_SCHEMA))
        routes.write_batch(current.withColumns({"corrected": F.col("correction_id").isNotNull(), "epoch": F.lit(epoch)}),
                           batch=epoch + 1, quarantine=False, mode="append")

    both = records.unionByName(corrections, allowMissingColumns=True)
    return start(both.writeStream.outputMode("append").foreachBatch(write), f"{work}/checkpoint", None, available_now)


def stream_route_corrections(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Every key of the stream-fed event table with its route after the corrections issued
    so far, and the correction applied."""
    w = _work(spark, "route-corrections", work)
    issued = tables.stream(spark, folder, tables.CORRECTIONS, tables.CORRECTION_SCHEMA)
    finish(correct_topic_routes(spark, _topic(spark, folder), issued, w))
    return corrected_routes(spark, w).scan().select(
        "rowkeyid", "routeName", F.when(F.col("corrected"), F.col("correction_id")).alias("correction_id"))


def load_archive(spark: SparkSession, archive: str, table: KeyedTable, quarantine: str) -> int | None:
    """Load an archive of payload lines into a keyed event table as one batch.

    Lines that do not parse go to ``quarantine`` with their text and reason; rows
    without a whole key, or whose copies disagree, go to the table's own.  An
    archive whose lines were loaded before, in whatever files and order, is left
    out.  Returns the batch number, or None for such an archive.
    """
    lines = read_archive(spark, archive)
    line = F.xxhash64("value").cast("decimal(38,0)")
    n, total, mixed = lines.agg(F.count(F.lit(1)), F.sum(line), F.expr("bit_xor(xxhash64(value, 1))")).first()
    mark = f"{table.path}/_archives/{n}-{total}-{mixed}"
    if fs.exists(spark, mark):
        return None
    parsed = sev.parsed(lines)
    batch = table.write_batch(with_row_key(parsed.where(F.col("reason").isNull()).select(*PAYLOAD_FIELDS)))
    parsed.where(F.col("reason").isNotNull()).select("value", "reason").write.parquet(f"{quarantine}/{BATCH}={batch}")
    fs.mkdirs(spark, mark)
    return batch


def archive_keyed_load(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Archive the topic as JSON lines, then load the archive into an empty keyed event table."""
    w = _work(spark, "archive-load", work)
    finish(archive_topic(spark, _topic(spark, folder), f"{w}/archive", f"{w}/checkpoint"))
    table = KeyedTable(spark, f"{w}/table").create()
    load_archive(spark, f"{w}/archive", table, f"{w}/quarantine")
    return table.scan()


def batch_topic_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids whose versions differ between the base batch and what the topic delivered."""
    delivered = sev.valid_events(tables.read(spark, folder, tables.MESSAGES).where(F.col("topic") == EVENT_TOPIC))
    return version_differences(tables.read(spark, folder, tables.EVENTS), delivered)


def overspeed_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Each overspeed event with the truck's last measured speed before it."""
    speeds = sev.heartbeats(tables.read(spark, folder, tables.MESSAGES))
    return overspeed_speeds(tables.both_event_batches(spark, folder), speeds)


def event_messages(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Event rows as messages for the driver-event topic (topic, key, value), and the rows
    that a payload cannot carry."""
    lines = events.withColumn("line", event_payload(events))
    sent = lines.where(F.col("line").isNotNull()).select(
        F.lit(EVENT_TOPIC).alias("topic"), F.col("driverId").cast("string").cast("binary").alias("key"), F.col("line").cast("binary").alias("value"))
    return sent, lines.where(F.col("line").isNull()).drop("line")


def event_topic_publish(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Publish the extra event batch to a stored topic, set aside what a payload cannot
    carry, and read the messages back."""
    w = _work(spark, "topic-publish", work)
    sent, unsent = event_messages(tables.read(spark, folder, tables.EVENTS_EXTRA))
    store_messages(sent, w)
    unsent.write.parquet(f"{w}/unsent")
    delivered = sev.parsed(tables.read(spark, w, tables.MESSAGES))
    return delivered.where(F.col("reason").isNull()).select("key", *PAYLOAD_FIELDS)


def fleet_refresh_report(spark: SparkSession, exports: str, events: str, topic: str, db: str, work: str) -> DataFrame:
    """Refresh every store from its source, then report per driver from the stores.

    ``exports`` holds the roster and timesheet exports, which go to the warehouse, and
    ``events`` the two event exports, which go to the keyed table.  The records in
    ``topic`` are archived as JSON lines.  The report has hours and miles, stored events,
    dangerous ones among them, and archived messages of each driver.
    """
    totals = warehouse_load_report(spark, exports, db, f"{work}/warehouse")
    table = KeyedTable(spark, f"{work}/events").create()
    for name in ("dangerous-driver.csv", "extra-driver.csv"):
        table.write_batch(with_row_key(read_csv(spark, f"{events}/{name}", tables.EVENT_SCHEMA)))
    finish(archive_topic(spark, _topic(spark, topic), f"{work}/archive", f"{work}/checkpoint"))
    stored = sev.driver_counts(table.scan())
    archived = (sev.parsed(read_archive(spark, f"{work}/archive")).where(F.col("reason").isNull() & F.col("driverId").isNotNull())
                .groupBy("driverId").agg(F.count(F.lit(1)).alias("messages")))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("events", "dangerous", "messages")]
    return (totals.join(stored, "driverId", "left").join(archived, "driverId", "left")
            .select("driverId", "name", "HOURS_LOGGED", "MILES_LOGGED", *counts))


STATUS_SCHEMA = ("truckId bigint, position struct<position_time: timestamp, msg_time: timestamp, part: int, pos: bigint, "
                 "latitude: double, longitude: double, driverId: bigint>, heartbeat struct<heartbeat_time: timestamp, "
                 "arrived: struct<msg_time: timestamp, part: int, pos: bigint>, speed_kmh: double>")


def truck_live_status(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Each truck's last known position, driver and speed from the two topics.

    Each micro-batch stores the newest it has seen per truck; the read takes the newest
    over all of them, so late records never replace newer ones.
    """
    w = _work(spark, "truck-status", work)
    records = read_topic_files(spark, folder, topic=None)
    finish(to_epoch_table(records, f"{w}/status", f"{w}/checkpoint", sev.truck_status))
    status = sev.newest_status(read_epochs(spark, f"{w}/status", STATUS_SCHEMA))
    return status.select("truckId", *[f"position.{c}" for c in ("position_time", "latitude", "longitude", "driverId")],
                         "heartbeat.heartbeat_time", "heartbeat.speed_kmh")


ALERT_SCHEMA = ("driverId bigint, eventId bigint, alert struct<msg_time: timestamp, part: int, pos: bigint, "
                "eventTime: timestamp, eventType: string, review_id: bigint>")


def unsafe_driver_alerts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Dangerous events of drivers whose verdict in force was unsafe when the record arrived.

    Retries and re-sent events raise one alert.  What counts is the verdict at the time of
    the record, so the alerts do not depend on when the stream is read.
    """
    w = _work(spark, "unsafe-alerts", work)
    periods = sev.unsafe_periods(tables.read(spark, folder, tables.REVIEWS))
    alerts = _per_batch(lambda events: sev.unsafe_alerts(events, periods))
    finish(to_epoch_table(_topic(spark, folder), f"{w}/alerts", f"{w}/checkpoint", alerts))
    found = sev.first_alerts(read_epochs(spark, f"{w}/alerts", ALERT_SCHEMA))
    return found.select("driverId", "eventId", *[f"alert.{c}" for c in ("eventTime", "eventType", "msg_time", "review_id")])


def review_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """For each decided safety review, what had arrived about the driver before it."""
    delivered = sev.valid_events(tables.read(spark, folder, tables.MESSAGES).where(F.col("topic") == EVENT_TOPIC))
    return history_before_reviews(tables.read(spark, folder, tables.REVIEWS), delivered,
                                  tables.read(spark, folder, tables.TIMESHEETS))


def topic_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: offsets, record count, missing offsets, NULL payloads and time range."""
    return sev.offset_audit(tables.read(spark, folder, tables.MESSAGES))


TOPIC_SUBSCRIBE_SQL = """
SELECT topic, part, pos, key, value, msg_time FROM event_messages WHERE topic = 'fleet-driver-events'
"""

TOPIC_OFFSET_AUDIT_SQL = """
SELECT topic, part, min(pos) AS min_pos, max(pos) AS max_pos, count(*) AS records,
       max(pos) - min(pos) + 1 - count(*) AS gaps, count(*) FILTER (WHERE value IS NULL) AS null_values,
       min(msg_time) AS first_time, max(msg_time) AS last_time
FROM event_messages GROUP BY topic, part
"""

STREAM_DEDUP_MESSAGES_SQL = """
SELECT part, pos, key, value FROM (
  SELECT part, pos, key, value,
         row_number() OVER (PARTITION BY key, value ORDER BY msg_time, part, pos) AS rn
  FROM event_messages WHERE topic = 'fleet-driver-events' AND value IS NOT NULL)
WHERE rn = 1
"""

OVERSPEED_EVIDENCE_SQL = r"""
WITH h AS (
  SELECT regexp_extract(v, '^([+-]?\d+);', 1)::BIGINT AS truckId,
         epoch_ms(regexp_extract(v, ';([+-]?\d+);', 1)::BIGINT) AT TIME ZONE 'UTC' AS heartbeat_time,
         regexp_extract(v, '=(.*)$', 1)::DOUBLE AS speed_kmh, msg_time, part, pos
  FROM (SELECT *, decode(value) AS v FROM event_messages WHERE topic = 'fleet-heartbeats' AND value IS NOT NULL)
  WHERE regexp_full_match(v, '[+-]?\d+;[+-]?\d+;speed=[+-]?(\d+(\.\d*)?|\.\d+)')),
last AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY truckId, heartbeat_time ORDER BY msg_time DESC, part DESC, pos DESC) = 1),
e AS (SELECT DISTINCT eventId, truckId, eventTime
      FROM (SELECT * FROM truck_events UNION ALL SELECT * FROM truck_events_extra)
      WHERE truckId IS NOT NULL AND eventTime IS NOT NULL AND lower(trim(eventType)) = 'overspeed')
SELECT e.*, last.heartbeat_time, last.speed_kmh
FROM e ASOF LEFT JOIN last ON e.truckId = last.truckId AND e.eventTime >= last.heartbeat_time
"""

EVENT_TOPIC_PUBLISH_SQL = """
SELECT CAST(driverId AS VARCHAR)::BLOB AS key, eventId, driverId, nullif(driverName, '') AS driverName,
       date_trunc('millisecond', eventTime) AS eventTime, nullif(eventType, '') AS eventType,
       latitudeColumn, longitudeColumn, routeId, nullif(routeName, '') AS routeName, truckId
FROM truck_events_extra
WHERE NOT regexp_matches(concat(driverName, eventType, routeName), '[\\r\\n]')
  AND coalesce(isfinite(latitudeColumn), true) AND coalesce(isfinite(longitudeColumn), true)
"""
