"""Corpus operators against plain versions of themselves, on small made-up rows."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from fleetlake.llm import contamination, neighbours, packing, preferences, toxicity


@pytest.mark.parametrize("seed", range(6))
def test_windows_are_filled_as_by_plain_best_fit(seed):
    rng = random.Random(seed)
    counts = {rng.randrange(1, 65): rng.randrange(1, 60) for _ in range(25)}
    room: list[int] = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fitting = [r for r in room if r >= length]
            best = min(fitting) if fitting else 64
            if fitting:
                room.remove(best)
            room.append(best - length)
    filled: Counter[int] = Counter()
    runs = packing.best_fit_runs(counts, 64)
    for length, many in counts.items():
        own = sorted(r for r in runs if r[0] == length)
        for run, after in zip(own, [*(r[1] for r in own[1:]), many]):
            for k in range(after - run[1]):
                filled[run[2] + k // run[3]] += length
    assert Counter(64 - n for n in filled.values()) == Counter(room)


def test_preferences_equal_a_plain_rendering(spark):
    rng = random.Random(3)
    turn = lambda: (rng.choice(["user", "assistant", "system"]), rng.choice(["", "é", "a b", "x\ny"]))
    pairs = []
    for i in range(120):
        prompt = [turn() for _ in range(rng.randrange(4))]
        pairs.append((i, prompt + [turn() for _ in range(rng.randrange(3))], prompt + [turn() for _ in range(rng.randrange(3))]))

    def plain(turns):
        text, mask = "", []
        for role, words in turns:
            text += f"<|im_start|>{role}\n"
            if role == "assistant":
                mask.append((len(text), len(text) + len(words) + len("<|im_end|>")))
            text += f"{words}<|im_end|>\n"
        return text, mask

    kind = "array<struct<role:string,text:string>>"
    got = {r.id: r for r in preferences.format_preferences(spark.createDataFrame(pairs, f"id int, chosen {kind}, rejected {kind}")).collect()}
    for i, chosen, rejected in pairs:
        shared = 0
        while shared < min(len(chosen), len(rejected)) and chosen[shared] == rejected[shared]:
            shared += 1
        r = got[i]
        assert (r.shared_turns, r.prompt) == (shared, plain(chosen[:shared])[0])
        for text, mask, turns in ((r.chosen_text, r.chosen_mask, chosen), (r.rejected_text, r.rejected_mask, rejected)):
            assert (text, [tuple(m) for m in mask]) == plain(turns[shared:])


def test_passages_are_those_that_share_enough_text(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randrange(2, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    items = [(i, text(rng.randrange(12, 90))) for i in range(12)]
    documents = []
    for i in range(150):
        item = rng.choice(items)[1]
        start = rng.randrange(len(item))
        documents.append((i, f"{text(20)} {item[start:start + rng.choice([8, 20, 64, 90, 300])]} {text(20)}"))

    def shares(document, item):
        return any(item[k:k + contamination.SHORTEST] in document for k in range(len(item) - contamination.SHORTEST + 1))

    found = contamination.find_passages(spark.createDataFrame(documents, "doc_id bigint, text string"),
                                        spark.createDataFrame(items, "item_id bigint, text string")).collect()
    got = {(r.doc_id, r.item_id) for r in found}
    must = {(i, k) for i, document in documents for k, item in items if shares(document, item)}
    # Shorter parts may be found as well, but no document without any part of the item is.
    may = {(i, k) for i, document in documents for k, item in items if any(item[s:s + 30] in document for s in range(len(item) - 29))}
    assert must and must <= got <= may


def test_neighbours_have_exact_scores_in_order(spark):
    rng = np.random.default_rng(5)
    vectors = np.concatenate([rng.normal(size=(300, 8)), np.tile(rng.normal(size=8), (30, 1))]).round(2)
    rows = [(int(i), [float(x) for x in v]) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    usable = neighbours.usable_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    got: dict[int, list] = {}
    for r in neighbours.search(usable, usable.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    assert set(got) == set(range(0, 330, 20))
    hits = 0
    for query, found in got.items():
        scores = neighbours.inner_products(vectors, vectors[query:query + 1])[0]
        assert [r.rank for r in found] == list(range(1, 21)) and all(r.score == scores[r.vec_id] for r in found)
        order = [(-r.score, r.vec_id) for r in found]
        assert order == sorted(order) and query not in {r.vec_id for r in found}
        best = sorted((i for i in range(330) if i != query), key=lambda i: (-scores[i], i))[:20]
        hits += len(set(best) & {r.vec_id for r in found})
    assert hits >= 0.9 * 20 * len(got)


@pytest.mark.parametrize("count", [1, 3, 40])
def test_nearest_rows_of_many_queries_equal_one_query_at_a_time(count):
    rng = np.random.default_rng(6)
    rows = rng.integers(-2, 3, size=(count, 4)).astype(float)  # many ties
    ids = np.sort(rng.integers(0, 30, size=count))  # some ids repeat
    asked, queries = np.array([ids[0], 7, 7, 99]), rng.integers(-2, 3, size=(4, 4)).astype(float)
    queries[3] = rows[0] = 1e200  # their product is infinite
    want = []
    for name, query in zip(asked, queries):
        with np.errstate(over="ignore"):
            scores = neighbours.inner_products(rows, query[None])[0]
        order = sorted(range(count), key=lambda i: (ids[i] == name, -scores[i], i))[:5]
        want += [(name, ids[i], scores[i]) for i in order if ids[i] != name]
    with np.errstate(over="ignore"):
        got = neighbours.nearest(ids, rows, asked, queries, 5)
    assert list(zip(*got)) == want


def test_toxicity_weights_follow_the_plain_risk():
    """The learned score has a lower corrected risk than scores shifted or scaled from it."""
    rng = random.Random(6)
    texts = [" ".join(rng.choice("one two three four five six seven".split()) for _ in range(12)) + " grubl" * (i % 3 == 0) for i in range(300)]
    positive = np.array([i % 6 == 0 for i in range(300)])  # half of the insults are confirmed
    prior = 1 / 3
    weights, bias = toxicity.train(texts, positive, prior, decay=0.0)
    sums = np.array([weights[toxicity.text_features(t)].sum() for t in texts])

    def risk(score):
        called_clean, called_toxic = np.logaddexp(0, score), np.logaddexp(0, -score)
        rest = called_clean[~positive].mean() - prior * called_clean[positive].mean()
        return prior * called_toxic[positive].mean() + max(0.0, rest)

    learned = risk(sums + bias)
    assert learned < risk(np.full(300, np.log(prior / (1 - prior))))
    assert all(learned <= risk(sums + bias + shift) + 0.05 for shift in (-2, 2)) and learned < risk(-sums + bias)


def test_toxicity_training_needs_little_memory_beyond_its_features():
    rng = np.random.default_rng(1)
    texts = [" ".join(f"{n:03x}" for n in rng.integers(0, 4000, size=4000)) for _ in range(1500)]  # made up for the test
    n_features = sum(len(toxicity.text_features(text)) for text in texts)
    tracemalloc.start()
    toxicity.train(texts, np.arange(1500) % 4 == 0, 0.1, steps=2)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 24 * n_features
