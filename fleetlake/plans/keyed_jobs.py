"""Jobs on the keyed event table: load, upsert, scans, lookups, updates, history.

Each job builds its own table under the shared scratch folder (or at a
given path): batch 1 is the base event batch and batch 2 the extra batch,
both keyed by ``driverId|truckId|eventId|time``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.columns import is_dangerous, strip_ws
from fleetlake.operators.events import with_row_key
from fleetlake.plans.event_reports import ROW_KEY_SQL, TIME_TEXT_SQL
from fleetlake.operators.keyed import EVENT_MAPPING, KeyedTable, latest_corrections
from fleetlake.session import scratch_path
from fleetlake.sources import fs, tables
from fleetlake.sources.csv import read_csv

NEW_ROUTE = "Los Angeles to Santa Clara"
DEFAULT_DRIVER = 7


def keyed_rows(events: DataFrame) -> DataFrame:
    """Event rows with the key text of their time and their composite row key."""
    return with_row_key(events)


def keyed_column_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Base-batch rows with all key parts, projected onto the stored layout."""
    rows = keyed_rows(tables.read(spark, folder, tables.EVENTS)).where(F.col("rowkeyid").isNotNull())
    return EVENT_MAPPING.to_stored(rows)


def load_batches(spark: SparkSession, folder: str, path: str | None = None,
                 with_extra: bool = True) -> KeyedTable:
    """A new keyed table holding the base batch (batch 1) and, optionally, the extra batch."""
    table = KeyedTable(spark, path or scratch_path(spark, "keyed-events")).create()
    table.write_batch(keyed_rows(tables.read(spark, folder, tables.EVENTS)))
    if with_extra:
        table.write_batch(keyed_rows(tables.read(spark, folder, tables.EVENTS_EXTRA)))
    return table


def keyed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Create the table and bulk-write the base batch; read it back."""
    return load_batches(spark, folder, with_extra=False).scan()


def keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Base batch, then the extra batch written into the same table; read back."""
    return load_batches(spark, folder).scan()


def keyed_scan(spark: SparkSession, folder: str, event_type: str = "Overspeed") -> DataFrame:
    """Stored keys whose current event type equals ``event_type`` exactly.

    The filter runs after the per-key merge, so a replaced value never matches.
    """
    state = load_batches(spark, folder).scan()
    return state.where(F.col("eventType") == F.lit(event_type)).select("rowkeyid", "eventType")


def keyed_lookup(spark: SparkSession, folder: str, driverId: int | None = None, truckId: int | None = None,
                 eventId: int | None = None, eventTime: str | None = None) -> DataFrame:
    """The stored row whose key equals the one built from all four parts.

    Without parts, looks up driver 1's stored event with the least id.
    """
    table = load_batches(spark, folder)
    if None in (driverId, truckId, eventId, eventTime):
        pick = (table.lookup(driverId=1).orderBy("eventId", "rowkeyid")
                .select("driverId", "truckId", "eventId", "eventTime").first())
        if pick is None:
            return table.scan().limit(0)
        driverId, truckId, eventId, eventTime = pick
    return table.lookup(driverId=driverId, truckId=truckId, eventId=eventId, eventTime=eventTime)


def keyed_prefix_lookup(spark: SparkSession, folder: str, driverId: int = DEFAULT_DRIVER,
                        truckId: int | None = None, eventId: int | None = None,
                        eventTime: str | None = None) -> DataFrame:
    """Stored rows matching the leading key parts given."""
    return load_batches(spark, folder).lookup(driverId=driverId, truckId=truckId,
                                              eventId=eventId, eventTime=eventTime)


def most_common_route(state: DataFrame, driver: int) -> str | None:
    """The driver's most frequent stored route name (one small aggregate)."""
    row = (state.where((F.col("driverId") == driver) & F.col("routeName").isNotNull())
           .groupBy("routeName").count()
           .orderBy(F.col("count").desc(), F.col("routeName")).first())
    return row["routeName"] if row else None


def rename_driver_route(table: KeyedTable, driver: int, old: str | None, new: str) -> str | None:
    """Give the driver's stored rows whose route equals ``old`` (ignoring case)
    route ``new``, written back as the next batch.  Without ``old``, the
    driver's most frequent route is renamed.  Returns the old name used."""
    keys = table.key_range(driver)
    if old is None:
        old = most_common_route(table.scan(keys=keys), driver)
    if old is None:
        return None
    where = (F.col("driverId") == driver) & (F.lower(F.col("routeName")) == F.lower(F.lit(old)))
    table.update(where, {"routeName": F.lit(new)}, keys=keys)
    return old


def keyed_update(spark: SparkSession, folder: str, driver: int = DEFAULT_DRIVER,
                 old: str | None = None, new: str = NEW_ROUTE) -> DataFrame:
    """Rename one driver's route on its stored rows and write them back as a new batch."""
    table = load_batches(spark, folder)
    rename_driver_route(table, driver, old, new)
    return table.scan().select("rowkeyid", "routeName")


def keyed_state_as_of_batch(spark: SparkSession, folder: str, batch: int = 1) -> DataFrame:
    """The table as it stood after ``batch``, ignoring later writes."""
    return load_batches(spark, folder).scan(as_of=batch)


def keyed_batch_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Cells the extra batch added or changed."""
    return load_batches(spark, folder).diff(1, 2)


def keyed_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact both batches into a one-batch table at a new location; scan it."""
    table = load_batches(spark, folder)
    return table.compact(scratch_path(spark, "keyed-compacted")).scan()


def keyed_table_regions(spark: SparkSession, folder: str, regions: int = 16) -> DataFrame:
    """Rewrite the table in key order, split into ``regions`` of similar size, and list
    each region's key range and number of rows."""
    return load_batches(spark, folder).compact(scratch_path(spark, "keyed-regions"), regions).regions()


def route_match(name: Column) -> Column:
    """A route name as corrections compare it: trimmed, ignoring case."""
    return F.lower(strip_ws(name))


def with_corrections(state: DataFrame, corrections: DataFrame) -> DataFrame:
    """Rows with their route corrected, and the id of the correction applied (NULL if
    none).  Per old name the latest correction wins."""
    latest = latest_corrections(corrections, route_match)
    return (state.join(latest, route_match(F.col("routeName")) == F.col("__match"), "left")
            .withColumn("routeName", F.coalesce(F.col("__new_name"), F.col("routeName")))
            .drop("__match", "__new_name"))


def apply_route_corrections(table: KeyedTable, corrections: DataFrame) -> DataFrame:
    """Apply route-name corrections to the current state in one pass.

    Names match after trimming and ignoring case; per old name the latest
    correction wins.  Corrected rows are written back as the next batch.
    Returns every stored key with its route after the pass and the applied
    correction id.
    """
    applied = with_corrections(table.scan(), corrections)
    changed = applied.where(F.col("correction_id").isNotNull()).drop("correction_id")
    table.write_state(changed)
    return applied.select("rowkeyid", "routeName", "correction_id")


def route_corrections_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the route-name corrections table to a freshly loaded keyed event table."""
    table = load_batches(spark, folder)
    return apply_route_corrections(table, tables.read(spark, folder, tables.CORRECTIONS))


def keyed_table_retention(spark: SparkSession, folder: str, keep_from: int = 2) -> DataFrame:
    """Load both batches, apply the route corrections as a third, and drop what is
    older than the state after batch ``keep_from``.  Returns the state after each
    batch that is left."""
    table = load_batches(spark, folder)
    # A loaded batch's state is stored before the corrections, which then read it merged.
    loaded = keep_from in table.batches()
    if loaded:
        table.keep_from(keep_from)
    apply_route_corrections(table, tables.read(spark, folder, tables.CORRECTIONS))
    if not loaded:
        table.keep_from(keep_from)
    states = [table.scan(as_of=batch).select(F.lit(batch).alias("as_of_batch"), "*") for batch in table.batches()]
    return reduce(DataFrame.unionByName, states)


def update_driver_report(table: KeyedTable, path: str, batch: int) -> None:
    """Bring the stored report of events per driver up to date with one batch of the table.

    The report after each batch is stored as ``<path>/batch=<n>``.  It comes from the one
    before and what this batch changed, so the table itself is not read again; a batch
    that was applied before changes nothing.  Keys keep their driver and time, so a
    driver's number of events and last event only grow.
    """
    spark, target = table.spark, f"{path}/batch={batch}"
    if fs.exists(spark, f"{target}/_SUCCESS"):
        return
    dangerous = lambda c: F.coalesce(is_dangerous(F.col(c)), F.lit(False)).cast("int")
    found = table.changes(batch, ["driverId", "eventTime", "eventType"]).groupBy(F.col("new_driverId").alias("driverId")).agg(
        F.count_if("is_new").alias("more"), F.sum(dangerous("new_eventType") - dangerous("old_eventType")).alias("more_dangerous"),
        F.max("new_eventTime").alias("latest"))
    if batch == 1:
        report = spark.createDataFrame([], DRIVER_REPORT_SCHEMA)
    else:
        report = spark.read.schema(DRIVER_REPORT_SCHEMA).parquet(f"{path}/batch={batch - 1}")
    zero = F.lit(0)
    last = F.greatest("last_event", "latest")
    changed = (F.col("changed_in").isNull() | (F.coalesce("more", zero) != 0) | (F.coalesce("more_dangerous", zero) != 0)
               | (last != F.col("last_event")))
    (report.join(found, "driverId", "full")
     .select("driverId", (F.coalesce("events", zero) + F.coalesce("more", zero)).alias("events"),
             (F.coalesce("dangerous", zero) + F.coalesce("more_dangerous", zero)).alias("dangerous"), last.alias("last_event"),
             F.when(changed, F.lit(batch)).otherwise(F.col("changed_in")).alias("changed_in"))
     .write.mode("append").parquet(target))


DRIVER_REPORT_SCHEMA = "driverId bigint, events bigint, dangerous bigint, last_event string, changed_in int"


def incremental_driver_report(spark: SparkSession, folder: str) -> DataFrame:
    """Events, dangerous events and last event per driver, stored after the base batch and
    then brought up to date from what the extra batch changed."""
    table, path = load_batches(spark, folder), scratch_path(spark, "driver-report")
    for batch in table.batches():
        update_driver_report(table, path, batch)
    return spark.read.schema(DRIVER_REPORT_SCHEMA).parquet(f"{path}/batch={table.batches()[-1]}")


def keyed_event_job(spark: SparkSession, csv_folder: str, table_path: str,
                    driver: int = DEFAULT_DRIVER, old: str | None = None,
                    new: str = NEW_ROUTE) -> DataFrame:
    """The keyed event job from raw files.

    Reads ``dangerous-driver.csv`` (base) and ``extra-driver.csv`` (extra) from
    ``csv_folder`` with the declared event schema, keys them, loads the base
    batch and upserts the extra batch into the table at ``table_path`` (created
    if absent), renames the driver's route and writes it back.  Returns the
    final state.
    """
    table = KeyedTable(spark, table_path).create()
    for name in ("dangerous-driver.csv", "extra-driver.csv"):
        batch = read_csv(spark, f"{csv_folder.rstrip('/')}/{name}", tables.EVENT_SCHEMA,
                         timestamp_format="yyyy-MM-dd HH:mm:ss.SSS")
        table.write_batch(keyed_rows(batch))
    rename_driver_route(table, driver, old, new)
    return table.scan()


# Expected results as SQL (DuckDB dialect).  The table state is stated without
# any merge logic: each batch keyed and deduplicated, conflicting keys
# dropped, then the extra batch's non-NULL cells over the base batch's.

EVENT_FIELDS = ["eventId", "driverId", "driverName", "eventTime", "eventType",
                "latitudeColumn", "longitudeColumn", "routeId", "routeName", "truckId"]


def _keyed_sql(table: str, time: str = "eventTime") -> str:
    text = TIME_TEXT_SQL.replace("eventTime", time)
    key = ROW_KEY_SQL.replace(TIME_TEXT_SQL, text)
    return f"""SELECT DISTINCT {key} AS rowkeyid, eventId, driverId, driverName,
      {text} AS eventTime, eventType, latitudeColumn, longitudeColumn, routeId, routeName, truckId
    FROM {table} WHERE driverId IS NOT NULL AND truckId IS NOT NULL AND eventTime IS NOT NULL"""


def state_ctes(time: str = "eventTime") -> str:
    """CTEs ``b`` (state after the base batch) and ``s`` (after the extra batch).
    ``time`` is the SQL for the event time as the batches carry it."""
    return f"""
bk AS ({_keyed_sql("truck_events", time)}),
b AS (SELECT * FROM bk WHERE rowkeyid IN (SELECT rowkeyid FROM bk GROUP BY rowkeyid HAVING count(*) = 1)),
xk AS ({_keyed_sql("truck_events_extra", time)}),
x AS (SELECT * FROM xk WHERE rowkeyid IN (SELECT rowkeyid FROM xk GROUP BY rowkeyid HAVING count(*) = 1)),
s AS (SELECT coalesce(b.rowkeyid, x.rowkeyid) AS rowkeyid,
             {", ".join(f"coalesce(x.{c}, b.{c}) AS {c}" for c in EVENT_FIELDS)}
      FROM b FULL OUTER JOIN x ON b.rowkeyid = x.rowkeyid)"""


STATE_CTES = state_ctes()

KEYED_COLUMN_MAPPING_SQL = f"""
SELECT {ROW_KEY_SQL} AS rowkeyid, {", ".join(
    f"{TIME_TEXT_SQL} AS cf1__eventTime" if c == "eventTime" else f"{c} AS cf1__{c}" for c in EVENT_FIELDS)}
FROM truck_events WHERE driverId IS NOT NULL AND truckId IS NOT NULL AND eventTime IS NOT NULL
"""

KEYED_LOAD_SQL = f"WITH {STATE_CTES} SELECT * FROM b"

KEYED_UPSERT_SQL = f"WITH {STATE_CTES} SELECT * FROM s"

KEYED_SCAN_SQL = f"WITH {STATE_CTES} SELECT rowkeyid, eventType FROM s WHERE eventType = 'Overspeed'"

KEYED_LOOKUP_SQL = f"""WITH {STATE_CTES}
SELECT * FROM s WHERE rowkeyid = (SELECT rowkeyid FROM s WHERE driverId = 1 ORDER BY eventId, rowkeyid LIMIT 1)"""

KEYED_PREFIX_LOOKUP_SQL = f"WITH {STATE_CTES} SELECT * FROM s WHERE driverId = {DEFAULT_DRIVER}"

KEYED_UPDATE_SQL = f"""WITH {STATE_CTES},
old AS (SELECT routeName FROM s WHERE driverId = {DEFAULT_DRIVER} AND routeName IS NOT NULL
        GROUP BY routeName ORDER BY count(*) DESC, routeName LIMIT 1)
SELECT rowkeyid, CASE WHEN driverId = {DEFAULT_DRIVER} AND lower(routeName) = (SELECT lower(routeName) FROM old)
                      THEN '{NEW_ROUTE}' ELSE routeName END AS routeName
FROM s"""

KEYED_STATE_AS_OF_BATCH_SQL = KEYED_LOAD_SQL

KEYED_COMPACTION_SQL = KEYED_UPSERT_SQL

KEYED_BATCH_DIFF_SQL = f"""WITH {STATE_CTES},
d AS (SELECT s.rowkeyid, b.rowkeyid IS NULL AS is_new,
             {", ".join(f"CAST(b.{c} AS VARCHAR) AS o_{c}, CAST(s.{c} AS VARCHAR) AS n_{c}" for c in EVENT_FIELDS)}
      FROM s LEFT JOIN b ON s.rowkeyid = b.rowkeyid)
""" + "\nUNION ALL\n".join(
    f"""SELECT rowkeyid, '{c}' AS "column", CASE WHEN is_new THEN NULL ELSE o_{c} END AS old_value,
       n_{c} AS new_value, CASE WHEN is_new THEN 'added' ELSE 'updated' END AS change
FROM d WHERE CASE WHEN is_new THEN n_{c} IS NOT NULL ELSE o_{c} IS DISTINCT FROM n_{c} END"""
    for c in EVENT_FIELDS)

ROUTE_CORRECTIONS_APPLY_SQL = f"""WITH {STATE_CTES},
c AS (SELECT lower(trim(old_name)) AS m, new_name, correction_id,
             row_number() OVER (PARTITION BY lower(trim(old_name)) ORDER BY issued_at DESC, correction_id DESC) AS rn
      FROM route_corrections)
SELECT s.rowkeyid, coalesce(c.new_name, s.routeName) AS routeName, c.correction_id
FROM s LEFT JOIN c ON lower(trim(s.routeName)) = c.m AND c.rn = 1"""

KEYED_TABLE_RETENTION_SQL = f"""WITH {STATE_CTES},
c AS (SELECT lower(trim(old_name)) AS m, new_name,
             row_number() OVER (PARTITION BY lower(trim(old_name)) ORDER BY issued_at DESC, correction_id DESC) AS rn
      FROM route_corrections)
SELECT 2 AS as_of_batch, rowkeyid, {", ".join(EVENT_FIELDS)} FROM s
UNION ALL
SELECT 3, rowkeyid, {", ".join("coalesce(c.new_name, s.routeName)" if f == "routeName" else f for f in EVENT_FIELDS)}
FROM s LEFT JOIN c ON lower(trim(s.routeName)) = c.m AND c.rn = 1"""

_REPORT_SQL = """SELECT driverId, count(*) AS events, max(eventTime) AS last_event,
  count(*) FILTER (lower(trim(eventType)) IN ('overspeed', 'lane departure', 'hard brake',
                                              'unsafe following distance', 'unsafe tail distance')) AS dangerous"""

INCREMENTAL_DRIVER_REPORT_SQL = f"""WITH {STATE_CTES},
r1 AS ({_REPORT_SQL} FROM b GROUP BY driverId),
r2 AS ({_REPORT_SQL} FROM s GROUP BY driverId)
SELECT driverId, r2.events, r2.dangerous, r2.last_event,
       CAST(CASE WHEN (r1.events, r1.dangerous, r1.last_event) IS NOT DISTINCT FROM (r2.events, r2.dangerous, r2.last_event)
                 THEN 1 ELSE 2 END AS INT) AS changed_in
FROM r2 LEFT JOIN r1 USING (driverId)"""
