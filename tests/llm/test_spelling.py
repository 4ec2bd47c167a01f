"""Spelling variants against a comparison of all words, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from fleetlake.llm import spelling


def plain_variants(texts, min_letters=5, min_count=3, ratio=2):
    counts = Counter("".join(c.lower() if c < "\x80" else c for c in word)
                     for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    others = {w: [v for v in words if v != w and near(v, w)] for w in words}
    form = {}
    for word, n in words.items():
        best = min(others[word], key=lambda v: (-words[v], v), default=None)
        form[word] = best if best is not None and words[best] >= ratio * n else None
    rows = []
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, n, len(others[word]), form[word], words.get(form[word]), root))
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    """Made-up words, some with doubled or changed letters, of very unequal frequency."""
    rng = random.Random(8)
    stems = ["".join(rng.choice("aabcé") for _ in range(rng.randrange(4, 8))) for _ in range(60)] + ["AAAAAA", "long" * 3000]
    texts = [None, "", "12 34", "a"]
    for stem in stems:
        for _ in range(6):
            word = list(stem)
            at = rng.randrange(len(word))
            word[at:at + rng.randrange(2)] = rng.choice(["", "a", "b", "é", "×"])
            texts.append(", ".join(["".join(word)] * rng.randrange(1, 40)))
    return texts


@pytest.mark.parametrize("options", [{}, {"min_letters": 1, "min_count": 1, "ratio": 3}])
def test_variants_equal_a_comparison_of_all_words(spark, texts, options):
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    got = spelling.group_variants(docs, **options)
    assert got.columns == ["word", "n", "n_near", "form", "form_n", "root"]
    want = plain_variants(texts, **options)
    assert sorted(map(tuple, got.collect())) == want
    assert any(row[3] for row in want) and any(row[5] not in (row[0], row[3]) for row in want)


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "text string")).count() == 0
    with pytest.raises(ValueError):
        spelling.group_variants(spark.createDataFrame([], "text string"), ratio=1)
