"""Model jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import model
from fleetlake.sources import tables


def unsafe_driver_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """P(unsafe) for every roster driver, learnt from review verdicts; drivers with
    id divisible by five are held out of training."""
    features = model.driver_features(tables.read(spark, folder, tables.EVENTS),
                                     tables.read(spark, folder, tables.TIMESHEETS))
    labels = model.latest_verdicts(tables.read(spark, folder, tables.REVIEWS))
    return model.train_and_score(features, labels, tables.read(spark, folder, tables.ROSTER))
