"""Scoring documents for toxicity.

Confirmed toxic documents are few, and a document nobody has confirmed is not
thereby clean.  The classifiers therefore learn from positive and unlabelled
examples: the risk on unlabelled text is corrected by the share of toxic
documents that it must contain, and held at zero from below so that a model
cannot profit from that correction (Kiryo et al., "Positive-Unlabeled Learning
with Non-Negative Risk Estimator", NIPS 2017).

Several linear classifiers over hashed words are trained side by side, each
on the same confirmed documents and its own share of a bounded sample of the
others, and their scores averaged.  Beginnings of words count as features too:
languages that inflect or compound carry an insult's stem through many forms.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.storage import Scratch, read_table, unused_name
from fleetlake.llm.words import byte_sums, sum_hashes

#: The most documents to learn from: confirmed ones, and others over all classifiers.
MOST_POSITIVE = 2_000
MOST_UNLABELLED = 16_000
CLASSIFIERS = 4
FEATURES = 1 << 19
THRESHOLD = 0.7
#: Lengths of the word beginnings, in bytes.
BEGINNINGS = (4, 5, 6, 7, 8)

_SEPARATOR = np.ones(256, dtype=bool)
_SEPARATOR[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def text_features(text: str | None) -> np.ndarray:
    """Hashed distinct words and word beginnings of a whole text, letter case ignored."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    edge = np.diff(np.concatenate(([True], _SEPARATOR[data], [True])).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if len(starts) == 0:
        return np.empty(0, dtype=np.int32)
    sums = byte_sums(data, lower=True)
    found = [sum_hashes(sums, starts, ends)]
    for length in BEGINNINGS:
        longer = np.flatnonzero(ends - starts > length)
        found.append(sum_hashes(sums, starts[longer], starts[longer] + length) + np.uint64(1))
    return np.unique(np.concatenate(found) % np.uint64(FEATURES)).astype(np.int32)


def _sums(values: np.ndarray, index: np.ndarray, starts: np.ndarray, stretches: int = 1_000) -> np.ndarray:
    """The sum of ``values[index]`` over each stretch of ``index`` that begins at ``starts``.
    Only some stretches are looked up at a time, since ``index`` is as long as all texts together."""
    bounds, sums = np.append(starts, len(index)), np.empty(len(starts))
    for first in range(0, len(starts), stretches):
        part = bounds[first:first + stretches + 1]
        sums[first:first + stretches] = np.add.reduceat(values[index[part[0]:part[-1]]], part[:-1] - part[0])
    return sums


def train(texts: Iterable[str | None], positive: np.ndarray, prior: float, steps: int = 200, rate: float = 0.3,
          decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of one classifier by non-negative positive-unlabelled risk.

    Each feature is scaled by its log ratio of frequencies in positive and
    unlabelled text, so that the many words that say nothing add no noise.
    """
    rows = [text_features(text) for text in texts]
    n_rows = len(rows)
    n_positive, n_unlabelled = max(1, positive.sum()), max(1, (~positive).sum())
    in_positive, in_unlabelled = np.zeros(FEATURES, dtype=np.int64), np.zeros(FEATURES, dtype=np.int64)
    for row, is_positive in zip(rows, positive):  # a row has each feature once
        (in_positive if is_positive else in_unlabelled)[row] += 1
    ratio = np.log((in_positive + 1) / (n_positive + 2)) - np.log((in_unlabelled + 1) / (n_unlabelled + 2))
    seen = in_positive + in_unlabelled
    scale = np.where(seen > 2, ratio * seen / (seen + 20), 0)

    # Features without a scale have no part in any score, so only the others are learned.
    told = np.flatnonzero(scale)
    place = np.full(FEATURES, -1, dtype=np.int32)
    place[told] = np.arange(len(told))
    first_of_feature = np.cumsum(seen[told]) - seen[told]
    owner_by_feature, free = np.empty(seen[told].sum(), dtype=np.int32), first_of_feature.copy()
    for number, row in enumerate(rows):
        rows[number] = row = place[row][scale[row] != 0]
        owner_by_feature[free[row]] = number
        free[row] += 1
    sizes = np.array([len(row) for row in rows])
    filled, features = np.flatnonzero(sizes), np.concatenate(rows)
    del rows  # these arrays are as long as all texts together
    first_of_row = (np.cumsum(sizes) - sizes)[filled]
    scale = scale[told]
    weights, bias = np.zeros(len(told)), np.log(prior / (1 - prior))
    squares, bias_squares = np.full(len(told), 1e-8), 1e-8
    for _ in range(steps):
        score = np.full(n_rows, bias)
        if len(told):
            score[filled] += _sums(scale * weights, features, first_of_row)
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        as_negative = np.logaddexp(0, score)  # logistic loss of calling a document clean
        rest = as_negative[~positive].mean() - prior * as_negative[positive].mean()
        slope = np.empty(n_rows)
        if rest >= 0:
            slope[positive] = (prior * (chance[positive] - 1) - prior * chance[positive]) / n_positive
            slope[~positive] = chance[~positive] / n_unlabelled
        else:  # the corrected risk went below zero: step back from what drove it there
            slope[positive] = prior * chance[positive] / n_positive
            slope[~positive] = -chance[~positive] / n_unlabelled
        if len(told):
            gradient = scale * _sums(slope, owner_by_feature, first_of_feature) + decay * weights
            squares += gradient ** 2
            weights -= rate * gradient / np.sqrt(squares)
        bias_squares += slope.sum() ** 2
        bias -= rate * slope.sum() / np.sqrt(bias_squares)
    learned = np.zeros(FEATURES, dtype=np.float32)
    learned[told] = scale * weights
    return learned, float(bias)


def _is_held_out(doc_id: str = "doc_id") -> Column:
    """The third of documents whose labels are kept for judging the scores."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def fit_classifiers(documents: DataFrame, labels: DataFrame) -> list[tuple[np.ndarray, float]]:
    """Classifiers learned from ``documents`` (doc_id, text) outside the held-out third.

    Positive are documents that ``labels`` (doc_id, toxic) confirm as toxic;
    all other documents count as unlabelled.  The prior is the toxic share of
    the labelled ones.  Without any confirmed document the list is empty; a
    classifier that would see no unlabelled document is left out.
    """
    learned = labels.where(~_is_held_out() & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    marks = learned.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    total, toxic = marks.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic:
        return []
    prior = min(0.9, max(0.001, toxic / total))
    pool = documents.where(~_is_held_out() & F.col("doc_id").isNotNull()).select("doc_id", F.xxhash64("doc_id").alias("order"))
    drawn = (marks.where(F.col("toxic") == 1).join(pool, "doc_id").select("doc_id", "order", F.lit(True).alias("positive"))
             .orderBy("order", "doc_id").limit(MOST_POSITIVE)
             .unionByName(pool.join(marks.where(F.col("toxic") == 1), "doc_id", "left_anti")
                          .select("doc_id", "order", F.lit(False).alias("positive"))
                          .orderBy("order", "doc_id").limit(MOST_UNLABELLED)))
    every = F.sequence(F.lit(0), F.lit(CLASSIFIERS - 1))
    own = F.array(F.pmod(F.xxhash64("order"), F.lit(CLASSIFIERS)).cast("int"))
    share = F.explode(F.when(F.col("positive"), every).otherwise(own)).alias("share")

    def fit(part: pa.Table) -> pa.Table:
        positive = part["positive"].to_numpy()
        fitted = []
        if positive.any() and not positive.all():
            weights, bias = train((text.as_py() for text in part["text"]), positive, prior)
            fitted.append({"weights": weights.tobytes(), "bias": bias})
        return pa.Table.from_pylist(fitted, pa.schema([("weights", pa.binary()), ("bias", pa.float64())]))

    fitted = (documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "positive", share)
              .groupBy("share").applyInArrow(fit, "weights binary, bias double"))
    return [(np.frombuffer(row["weights"], dtype=np.float32), row["bias"]) for row in fitted.collect()]


def score_toxicity(documents: DataFrame, classifiers: list[tuple[np.ndarray, float]], column: str = "score") -> DataFrame:
    """``documents`` with a score from 0 to 1 in ``column``: the mean over the classifiers.

    Every whole text is scored, null and empty ones by the bias alone; without
    classifiers the score is 0.
    """
    weights = np.mean([w for w, _ in classifiers], axis=0) if classifiers else np.zeros(FEATURES, np.float32)
    bias = float(np.mean([b for _, b in classifiers])) if classifiers else -np.inf
    name = "text"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.array([weights[text_features(text.as_py())].sum() for text in batch.column(name)], dtype=np.float64)
            values = 1 / (1 + np.exp(-np.clip(sums + bias, -700, 700)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], names=[*batch.schema.names, column])

    schema = documents.drop(column).schema.add(column, "double")
    return documents.drop(column).mapInArrow(score, schema)


def keep_clean(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``documents`` that score below ``threshold``, as they are.  Each row is
    judged by its text alone, whatever its doc_id."""
    Scratch(documents.sparkSession, "toxicity")
    column = unused_name(documents, "score")
    scored = score_toxicity(documents, fit_classifiers(documents, labels), column)
    return scored.where(F.col(column) < threshold).drop(column)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, and whether its label was held out."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    Scratch(spark, "toxicity")
    scored = score_toxicity(documents.select("doc_id", "text"), fit_classifiers(documents, labels))
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
