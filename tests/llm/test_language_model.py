"""The language model's parts, and whether history helps on held-out texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from fleetlake.llm import language_model


def test_buckets_grow_with_the_corpus():
    sizes = [language_model.buckets_for(n) for n in (0, 1, 67_108_864, 67_108_865, 10 ** 10, 10 ** 12)]
    assert sizes == [8192, 8192, 8192, 16384, 131072, 1048576]
    assert all(size ** 2 >= n for size, n in zip(sizes[3:], (67_108_865, 10 ** 10, 10 ** 12)))


def test_runs_are_summed_as_one_by_one():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(500, 4))
    many = np.append(rng.integers(1, 9, 300), [400, 90, 1])
    start = np.cumsum(many) - many
    at = rng.integers(0, len(rows), many.sum())
    want = np.stack([rows[at[s:s + m]].sum(axis=0) for s, m in zip(start, many)])
    assert np.allclose(language_model._sums_of_runs(rows, at, start, many), want)


def test_history_tells_what_comes_next(spark):
    rng = random.Random(1)
    # Made-up texts in which every word but the first follows from the one before.
    follow = {w: rng.choice("qwertyuiopasdfgh") + w for w in (f"w{i}" for i in range(40))}
    def text():
        return " ".join(x for _ in range(60) for w in [rng.choice(list(follow))] for x in (w, follow[w]))
    docs = spark.createDataFrame([(i, text()) for i in range(400)], "doc_id bigint, text string")
    scored = language_model.score_documents(docs)
    unseen = scored.where("held_out").agg(F.avg("score"), F.avg("base_score"), F.count("*")).first()
    assert unseen[2] > 30 and unseen[0] > unseen[1]


def test_rare_words_are_counted_too(spark, monkeypatch):
    docs = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(i % 9 + 1))) for i in range(60)], "doc_id bigint, text string")
    want = sorted(language_model.score_documents(docs).select("doc_id", "n_known", F.round("base_score", 6)).collect())
    monkeypatch.setattr(language_model, "FREQUENT", 3)
    assert sorted(language_model.score_documents(docs).select("doc_id", "n_known", F.round("base_score", 6)).collect()) == want
