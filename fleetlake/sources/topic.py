"""Topic sources with one record envelope.

Every stream job works on records with the columns
``topic, part, pos, key, value, msg_time, msg_time_type`` (Kafka's topic,
partition, offset, key, value, timestamp and timestampType).  ``read_topic``
subscribes to a Kafka broker; ``read_topic_files`` replays topic records
stored as Parquet files (a dump of the topic, or files landing in a folder),
which is also how the jobs are exercised without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources import fs
from fleetlake.sources.tables import ANY_AGE

ENVELOPE_SCHEMA = ("topic string, part int, pos bigint, key binary, value binary, "
                   "msg_time timestamp, msg_time_type int")
ENVELOPE = ["topic", "part", "pos", "key", "value", "msg_time", "msg_time_type"]

EVENT_TOPIC = "fleet-driver-events"
HEARTBEAT_TOPIC = "fleet-heartbeats"


def topic_options(servers: str, topic: str, starting_offsets: str = "earliest",
                  fail_on_data_loss: bool = True, max_offsets_per_trigger: int | None = None,
                  min_partitions: int | None = None) -> dict[str, str]:
    """Kafka source options for one topic.

    ``max_offsets_per_trigger`` caps a micro-batch, so a catch-up after a
    long stop runs as many bounded batches instead of one huge one.
    ``min_partitions`` splits busy Kafka partitions over more Spark tasks,
    which spreads the payload parsing without a shuffle.
    """
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": starting_offsets, "failOnDataLoss": str(fail_on_data_loss).lower()}
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
               fail_on_data_loss: bool = True, max_offsets_per_trigger: int | None = None,
               min_partitions: int | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to one Kafka topic and return its records with the envelope columns.

    ``starting_offsets`` is ``earliest``, ``latest`` or Kafka's JSON offsets;
    it only applies to a new query, a restarted one resumes from its
    checkpoint.  ``fail_on_data_loss`` is a source option: with true, a query
    whose offsets were deleted by retention stops instead of skipping data.
    Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream.format("kafka")
    for k, v in topic_options(servers, topic, starting_offsets, fail_on_data_loss,
                              max_offsets_per_trigger, min_partitions).items():
        reader = reader.option(k, v)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("topic"), F.col("partition").alias("part"), F.col("offset").alias("pos"),
        F.col("key"), F.col("value"), F.col("timestamp").alias("msg_time"),
        F.col("timestampType").alias("msg_time_type"))


def _start_positions(spark: SparkSession, folder: str, pattern: str, topic: str,
                     positions: str | None) -> dict[int, int]:
    """Highest stored offset per partition of ``topic`` (one row per partition).

    With ``positions``, those of the first start are kept in that folder and
    used again, so a restart delivers what arrived in between.
    """
    if positions and fs.exists(spark, f"{positions}/_SUCCESS"):
        found = spark.read.schema("part int, pos bigint").parquet(positions)
    else:
        found = (spark.read.schema(ENVELOPE_SCHEMA).option("pathGlobFilter", pattern).parquet(folder)
                 .where(F.col("topic") == topic).groupBy("part").agg(F.max("pos").alias("pos")))
        if positions:
            found.write.mode("append").parquet(positions)
            found = spark.read.schema("part int, pos bigint").parquet(positions)
    return {r["part"]: r["pos"] for r in found.collect()}


def read_topic_files(spark: SparkSession, folder: str, topic: str | None = EVENT_TOPIC,
                     pattern: str = "event_messages*.parquet", starting: str = "earliest",
                     max_files_per_trigger: int | None = None, positions: str | None = None) -> DataFrame:
    """Replay topic records stored as Parquet files in ``folder`` as a stream.

    Files matching ``pattern`` are picked up once each, also when they land
    after the query started; progress is kept in the query's checkpoint.
    With ``topic`` only that topic's records are delivered.  ``starting =
    "latest"`` skips the records already stored when the subscription starts:
    only higher offsets of each partition are delivered.  ``positions`` names a
    folder beside the query's checkpoint that keeps that start for restarts.
    """
    reader = (spark.readStream.schema(ENVELOPE_SCHEMA).option("pathGlobFilter", pattern)
              .option("maxFileAge", ANY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.parquet(folder)
    if topic is not None:
        records = records.where(F.col("topic") == F.lit(topic))
    if starting == "latest":
        if topic is None:
            raise ValueError("starting='latest' needs a topic")
        start = _start_positions(spark, folder, pattern, topic, positions)
        if start:
            pairs = [x for p, o in start.items() for x in (F.lit(p), F.lit(o))]
            records = records.where(F.col("pos") > F.coalesce(F.create_map(*pairs)[F.col("part")], F.lit(-1)))
    elif starting != "earliest":
        raise ValueError("starting must be 'earliest' or 'latest'")
    return records.select(*ENVELOPE)


def publish(messages: DataFrame, servers: str) -> None:
    """Send messages (topic, key, value) to a Kafka broker."""
    messages.select("topic", "key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def store_messages(messages: DataFrame, folder: str, name: str = "event_messages") -> None:
    """Store messages (topic, key, value) in ``folder`` as topic records, which
    ``read_topic_files`` replays.  Each task's messages are one topic partition."""
    position = F.monotonically_increasing_id()
    stored = messages.select(
        "topic", F.shiftright(position, 33).cast("int").alias("part"), position.bitwiseAND(F.lit((1 << 33) - 1)).alias("pos"),
        "key", "value", F.current_timestamp().alias("msg_time"), F.lit(0).alias("msg_time_type"))
    stored.write.parquet(f"{folder}/{name}.parquet")
