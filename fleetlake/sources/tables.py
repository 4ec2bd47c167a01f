"""The fleet's source tables as Parquet files in one folder.

Each table is ``<folder>/<name>.parquet``.  Reads declare nothing beyond
the path: Parquet carries its schema, and Spark prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Spark's file source ignores files older than a week, and forgets which ones
#: it took; a limit beyond any real age makes every file count exactly once.
ANY_AGE = "36500d"

ROSTER = "driver_roster"
TIMESHEETS = "driver_timesheets"
EVENTS = "truck_events"
EVENTS_EXTRA = "truck_events_extra"
MESSAGES = "event_messages"
REVIEWS = "safety_reviews"
CORRECTIONS = "route_corrections"
PAY_RATES = "pay_rates"

EVENT_COLUMNS = ["eventId", "driverId", "driverName", "eventTime", "eventType",
                 "latitudeColumn", "longitudeColumn", "routeId", "routeName", "truckId"]

EVENT_SCHEMA = ("eventId bigint, driverId bigint, driverName string, eventTime timestamp, "
                "eventType string, latitudeColumn double, longitudeColumn double, "
                "routeId bigint, routeName string, truckId bigint")

TIMESHEET_SCHEMA = ("driverId bigint, week int, hours_logged int, miles_logged int, "
                    "submitted_at timestamp")

CORRECTION_SCHEMA = "correction_id bigint, old_name string, new_name string, issued_at timestamp"

ROSTER_SCHEMA = "driverId bigint, name string, location string, certified string, wage_plan string"


def table_path(folder: str, name: str) -> str:
    """Where source table ``name`` lives in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def both_event_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The base and the extra event batch together, copies kept."""
    return read(spark, folder, EVENTS).unionByName(read(spark, folder, EVENTS_EXTRA))


def stream(spark: SparkSession, folder: str, name: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files ``<name>*.parquet`` of ``folder`` as a stream; each file counts once,
    also when it lands later."""
    reader = (spark.readStream.schema(schema).option("pathGlobFilter", f"{name}*.parquet")
              .option("maxFileAge", ANY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
