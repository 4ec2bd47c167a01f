"""Intermediate tables in the shared folder, and reading the corpus tables."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import fleetlake
from fleetlake.session import scratch_path
from fleetlake.sources import fs


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that their
    Python workers can import it without having it installed."""
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    root = Path(fleetlake.__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="fleetlake-"), "fleetlake.zip")
    with zipfile.ZipFile(archive, "w") as package:
        for path in sorted(root.rglob("*.py")):
            package.write(path, Path("fleetlake") / path.relative_to(root))
    context.addPyFile(archive)
    _SHIPPED.add(context.applicationId)


class Scratch:
    """Tables one operator run writes to the shared folder and reads back.

    A written table cuts the lineage: a lost executor repeats the tasks that
    read it, not the work behind it.  ``drop`` removes a table of this run
    once no later step reads it.
    """

    def __init__(self, spark: SparkSession, label: str):
        ship_package(spark)
        self.spark = spark
        self.root = scratch_path(spark, label)
        self._paths: list[str] = []

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        path = f"{self.root}/{len(self._paths):02d}-{name}"
        df.write.parquet(path, partitionBy=partition_by)
        self._paths.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        for path in [p for p in self._paths if p.endswith(f"-{name}")]:
            fs.delete_own(self.spark, path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The corpus table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores as it takes to differ from every column of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
