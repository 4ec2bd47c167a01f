"""Running stream queries and writing their results.

``finish`` runs a query over everything available and stops (a bounded
catch-up run); without it a query runs until stopped.  Aggregations that
change over time are written per micro-batch into an *epoch table*: each
micro-batch appends its updated rows under ``epoch=<id>``, and a read keeps
the newest row per key.  Re-running a failed micro-batch writes the same rows
for the same epoch again, so the read result does not change.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetlake.sources import fs

EPOCH = "epoch"


def start(writer: DataStreamWriter, checkpoint: str, path: str | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start a query with its checkpoint.  With ``available_now`` it processes
    what is available and stops; otherwise it runs until stopped."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path) if path else writer.start()


def finish(query: StreamingQuery) -> None:
    """Wait for a bounded query to end, raising its failure if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def archive_json(records: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                 partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append each row as one JSON line under ``path`` (exactly once, via the
    file sink's commit log).  A NULL field is left out, so a row whose only
    field is NULL is written as ``{}``."""
    writer = records.writeStream.format("json").outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return start(writer, checkpoint, path, available_now)


def append_files(records: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 available_now: bool = True) -> StreamingQuery:
    """Append rows as files under ``path`` with the exactly-once file sink."""
    return start(records.writeStream.format(fmt).outputMode("append"), checkpoint, path, available_now)


def epoch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None, partition_by: Sequence[str] = ()):
    """A ``foreachBatch`` function storing each micro-batch (optionally
    transformed) once, as ``<path>/epoch=<id>``, in folders by ``partition_by``.

    Rows are written aside and moved into place whole, and a micro-batch that
    a restart repeats is left as it was stored, so sums over epochs are safe.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark, target = batch.sparkSession, f"{path}/{EPOCH}={epoch_id}"
        if fs.exists(spark, target):
            return
        aside = f"{path}/_aside/{uuid.uuid4().hex}"
        (transform(batch) if transform else batch).write.parquet(aside, partitionBy=list(partition_by) or None)
        if not fs.rename(spark, aside, target):
            raise OSError(f"could not move a stored micro-batch to {target}")
    return write


def to_epoch_table(records: DataFrame, path: str, checkpoint: str,
                   transform: Callable[[DataFrame], DataFrame] | None = None,
                   available_now: bool = True, partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Store what ``transform`` makes of each micro-batch in an epoch table.

    No state is kept between micro-batches and nothing is ever too late:
    readers combine the epochs.
    """
    writer = records.writeStream.outputMode("append").foreachBatch(epoch_writer(path, transform, partition_by))
    return start(writer, checkpoint, None, available_now)


BASE = "_base"
_THROUGH = re.compile(r"^through=(\d+)$")


def _latest_base(spark: SparkSession, path: str) -> int | None:
    marks = fs.glob(spark, f"{path}/{BASE}/through=*/_SUCCESS")
    found = [int(m.group(1)) for p in marks if (m := _THROUGH.match(p.rsplit("/", 2)[-2]))]
    return max(found) if found else None


def read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of an epoch table with their epoch number (empty if none yet).

    If the table was compacted, the newest compacted base stands for every
    epoch up to its own, and only later epoch folders are read (the epoch
    filter prunes the others without listing their files' contents).
    """
    full = f"{schema}, {EPOCH} bigint"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], full)
    rows = spark.read.schema(full).parquet(path)
    through = _latest_base(spark, path)
    if through is None:
        return rows
    base = spark.read.schema(schema).parquet(f"{path}/{BASE}/through={through}") \
        .withColumn(EPOCH, F.lit(through).cast("bigint"))
    return base.unionByName(rows.where(F.col(EPOCH) > through))


def compact_epochs(spark: SparkSession, path: str, schema: str,
                   reduce: Callable[[DataFrame], DataFrame]) -> int | None:
    """Write the reduced state of every epoch so far as a base under ``<path>/_base``.

    ``reduce`` turns the rows of all epochs into the rows the table stands
    for (for example the newest row per key).  Later reads start from the
    base and read only newer epochs; the epoch folders themselves are kept.
    Returns the last epoch the base covers, or None for an empty table.
    """
    rows = read_epochs(spark, path, schema)
    top = rows.agg(F.max(EPOCH)).first()[0]
    if top is None:
        return None
    reduce(rows.where(F.col(EPOCH) <= top)).select(*[c.split()[0] for c in schema.split(",")]) \
        .write.parquet(f"{path}/{BASE}/through={top}")
    return int(top)
