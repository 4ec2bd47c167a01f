"""The risk model: held-out AUC, one score per roster driver, and determinism."""

from __future__ import annotations

import os

from fleetlake.operators.model import latest_verdicts
from fleetlake.plans.model_jobs import unsafe_driver_classifier


def auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_heldout_auc_and_shape(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    scores = unsafe_driver_classifier(spark, folder)
    rows = {r.driverId: r.p_unsafe for r in scores.collect()}
    roster = {r.driverId for r in spark.read.parquet(f"{folder}/driver_roster.parquet").select("driverId").distinct().collect()}
    assert set(rows) == roster and all(0.0 <= p <= 1.0 for p in rows.values())
    labels = {r.driverId: r.label for r in latest_verdicts(spark.read.parquet(f"{folder}/safety_reviews.parquet")).collect()}
    held = [d for d in labels if d % 5 == 0 and d in rows]
    value = auc([rows[d] for d in held], [labels[d] for d in held])
    assert value >= 0.62, value
    again = {r.driverId: r.p_unsafe for r in unsafe_driver_classifier(spark, folder).collect()}
    assert again == rows


def test_scores_after_observed_metrics_in_the_same_session(spark, sf001):
    from pyspark.sql import Observation
    from pyspark.sql import functions as F
    seen = Observation("rows")
    spark.range(10).observe(seen, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
    assert seen.get["n"] == 10
    scores = unsafe_driver_classifier(spark, sf001)
    assert scores.where("p_unsafe < 0 OR p_unsafe > 1").count() == 0
