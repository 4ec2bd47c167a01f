"""Driver risk model: per-driver features from events and timesheets, and a
logistic regression trained on safety-review verdicts with Spark ML.

Features are aggregates (one row per driver), so training data is small
whatever the event volume; the aggregation itself is distributed with
map-side partial sums.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.columns import DANGEROUS_TYPES, canonical_event_type

FEATURES = ["log_events", "dangerous_share", "log_miles", "log_hours", "hours_per_entry",
            "dangerous_per_kmile"] + [f"share_{i}" for i in range(len(DANGEROUS_TYPES))]


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Each driver's latest non-NULL verdict as a label: unsafe 1, safe 0."""
    order = F.when(F.col("verdict").isNotNull(), F.struct("reviewed_at", "review_id"))
    return (reviews.groupBy("driverId")
            .agg(F.max_by("verdict", order).alias("verdict"))
            .where(F.col("verdict").isNotNull())
            .select("driverId", (F.col("verdict") == "unsafe").cast("double").alias("label")))


def driver_features(events: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Per-driver features: event volume and the share of each dangerous type (distinct events),
    plausible miles and hours, and dangerous events per thousand miles."""
    t = canonical_event_type(F.col("eventType"))
    ev = (events.distinct().where(F.col("driverId").isNotNull())
          .withColumn("__t", t)
          .groupBy("driverId")
          .agg(F.count(F.lit(1)).alias("n_events"),
               F.count(F.when(F.col("__t").isin(DANGEROUS_TYPES), 1)).alias("n_dangerous"),
               *[F.count(F.when(F.col("__t") == name, 1)).alias(f"n_{i}") for i, name in enumerate(DANGEROUS_TYPES)]))
    ts = (timesheets.distinct().where(F.col("driverId").isNotNull())
          .groupBy("driverId")
          .agg(F.sum(F.when(F.col("miles_logged").between(0, 10000), F.col("miles_logged"))).alias("miles"),
               F.sum(F.when(F.col("hours_logged").between(0, 168), F.col("hours_logged"))).alias("hours"),
               F.count(F.when(F.col("hours_logged").between(0, 168), 1)).alias("entries")))
    f = ev.join(ts, "driverId", "full").na.fill(0)
    def safe(num, den):
        return F.when(F.col(den) > 0, F.col(num) / F.col(den)).otherwise(F.lit(0.0))

    return f.select(
        "driverId",
        F.log1p("n_events").alias("log_events"),
        safe("n_dangerous", "n_events").alias("dangerous_share"),
        F.log1p("miles").alias("log_miles"),
        F.log1p("hours").alias("log_hours"),
        safe("hours", "entries").alias("hours_per_entry"),
        F.when(F.col("miles") > 0, F.lit(1000.0) * F.col("n_dangerous") / F.col("miles"))
         .otherwise(F.lit(0.0)).alias("dangerous_per_kmile"),
        *[safe(f"n_{i}", "n_events").alias(f"share_{i}") for i in range(len(DANGEROUS_TYPES))])


def fit(features: DataFrame, labels: DataFrame, holdout_modulus: int = 5,
        reg: float = 0.01) -> tuple[list[float], float]:
    """Fit a logistic regression on labelled drivers outside the hold-out
    (driverId mod ``holdout_modulus`` = 0); returns coefficients and intercept
    on the original feature scale."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=reg,
                            elasticNetParam=0.0, standardization=True)
    train = (features.join(labels, "driverId")
             .where(F.pmod(F.col("driverId"), F.lit(holdout_modulus)) != 0))
    model = Pipeline(stages=[assembler, lr]).fit(train).stages[-1]
    return [float(c) for c in model.coefficients.toArray()], float(model.intercept)


def probability(coefficients: list[float], intercept: float) -> Column:
    """P(unsafe) as a built-in expression: the logistic of the linear margin."""
    margin = F.lit(intercept)
    for name, w in zip(FEATURES, coefficients):
        margin = margin + F.lit(w) * F.col(name)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def train_and_score(features: DataFrame, labels: DataFrame, drivers: DataFrame,
                    holdout_modulus: int = 5, reg: float = 0.01) -> DataFrame:
    """Fit on labelled drivers outside the hold-out and score every driver in
    ``drivers`` with P(unsafe).  Scoring is a plain column expression, so it
    runs in generated code without shipping the model to the tasks."""
    coefficients, intercept = fit(features, labels, holdout_modulus, reg)
    everyone = drivers.select("driverId").distinct().join(features, "driverId", "left").na.fill(0.0, FEATURES)
    return everyone.select("driverId", probability(coefficients, intercept).alias("p_unsafe"))
