"""Writing checked rows to a clean output and a quarantine in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

OUTCOME = "outcome"


def write_split(checked: DataFrame, reason_column: str, out: str) -> DataFrame:
    """Write rows with a NULL ``reason_column`` under ``<out>/outcome=clean`` and the
    rest under ``<out>/outcome=quarantine``, in a single job, and read both back.

    One partitioned write evaluates the checks once; the two outputs are
    separate folders that later jobs can read on their own.
    """
    outcome = F.when(F.col(reason_column).isNull(), "clean").otherwise("quarantine")
    checked.withColumn(OUTCOME, outcome).write.partitionBy(OUTCOME).parquet(out)
    spark = checked.sparkSession
    return spark.read.schema(checked.schema).parquet(out).select(*checked.columns)


def clean_rows(spark: SparkSession, out: str, schema: StructType | str) -> DataFrame:
    """Rows that passed every check, as written by ``write_split``."""
    return spark.read.schema(schema).parquet(f"{out}/{OUTCOME}=clean")


def quarantined_rows(spark: SparkSession, out: str, schema: StructType | str) -> DataFrame:
    """Rows that broke a rule, with their reason, as written by ``write_split``."""
    return spark.read.schema(schema).parquet(f"{out}/{OUTCOME}=quarantine")
