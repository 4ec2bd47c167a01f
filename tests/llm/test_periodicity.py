"""Periodic runs against a plain scan of every period, on small made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import periodicity


def plain_runs(words, min_words, min_periods):
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, min_periods * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    """Random texts over few words, with loops of many periods, some nested or side by side."""
    rng = random.Random(3)
    texts = [[], ["a"], ["a"] * 500, ["a", "b"] * 40 + ["a", "a", "b"] * 30, (["x"] * 30 + ["y"]) * 9]
    for n in range(150):
        words = [rng.choice("abcd"[:rng.randrange(1, 5)]) for _ in range(rng.randrange(120))]
        for _ in range(rng.randrange(4)):
            loop = [rng.choice("abcde") for _ in range(rng.randrange(1, 20))]
            at = rng.randrange(len(words) + 1)
            words[at:at] = (loop * 12)[:rng.randrange(1, 12 * len(loop) + 1)]
        texts.append(words)
    return texts


@pytest.mark.parametrize("limits", [(24, 3), (4, 2), (1, 2), (10, 5)])
def test_runs_equal_a_plain_scan(limits):
    texts = made_up_texts()
    numbers = np.array([hash(w) % 1000003 for t in texts for w in t], dtype=np.uint64)
    start, end, period = periodicity.runs_in(numbers, np.array([len(t) for t in texts]), *limits)
    bounds = np.append(0, np.cumsum([len(t) for t in texts]))
    for i, words in enumerate(texts):
        own = (start >= bounds[i]) & (start < bounds[i + 1])
        got = list(zip((start[own] - bounds[i]).tolist(), (end - start)[own].tolist(), period[own].tolist()))
        assert got == plain_runs(words, *limits)


def test_documents_collapse_to_one_period(spark):
    texts = [None, "", " \t\n", *("\n ".join(t) for t in made_up_texts()), "é x " * 30 + "end", "word " * 50_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "a b " * 20, "x"), (4, texts[4], "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    got = periodicity.collapse_runs(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for doc_id, text, _ in rows[:-3]:
        words = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        runs = plain_runs(words, 24, 3)
        assert (by_id[doc_id].n_words, [tuple(r) for r in by_id[doc_id].runs]) == (len(words), runs)
        assert by_id[doc_id].collapsed == plain_collapse(words, runs)
    assert by_id[None].collapsed == "a b" and by_id[len(texts) - 1].collapsed == "word"
    assert [tuple(r) for r in by_id[len(texts) - 1].runs] == [(0, 50_000, 1)]


def test_report_names_the_most_repetitive_run(spark):
    text = " ".join(["a", "b"] * 20 + ["c"] + ["d", "e", "f"] * 30 + ["g"] + ["h", "i"] * 45)
    report = periodicity.run_report(spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string"))
    first, none = report.orderBy("doc_id").collect()
    assert tuple(first)[1:6] == (3, 132, 90, 2, 45_000)
    assert first.runs_sha256 == hashlib.sha256(b"0,40,2\n41,90,3\n132,90,2\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"a b c d e f g h i").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(none) == (2, 0, None, None, None, None, empty, empty)


def test_empty_table(spark):
    assert periodicity.collapse_runs(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
