"""License templates against plain counts and regular expressions, on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from fleetlake.llm import licenses
from fleetlake.llm.license_templates import GRANTS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def words_of(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def plain_names(words):
    return sorted((i, label) for phrase, label in NAMES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split())


def test_names_equal_a_plain_scan(spark):
    rng = random.Random(4)
    pool = ["MIT", "license", "apache", "General", "public", "x", "é", "mit-license", "(GNU)", "2.0", "\n", "licensé", "under", "licensed", "the"]
    texts = [None, "", " . ", "MIT License", "mit license", "the MIT license " * 5000] + \
        [" ".join(rng.choice(pool) for _ in range(rng.randrange(60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "MIT license", "y")], "doc_id bigint, text string, matches string")
    got = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    for i, text in enumerate(texts):
        words = words_of(text)
        assert got[i].n_words == len(words)
        assert sorted((m.first_word, m.label) for m in got[i].matches if m.kind == "phrase") == plain_names(words)
        assert 0 <= got[i].n_license_words <= len(words)
    assert len(got[None].matches) == 1 and len(got) == len(texts) + 1


@pytest.mark.parametrize("template, pattern", [
    ("a [b] c", "a (b )?c "),
    ("a [b [c] d] <2> e", r"a (b (c )?d )?(\w+ ){0,2}e "),
    ("a <3>", r"a (\w+ ){0,3}"),
    ("[a] b [c]", "(a )?b (c )?"),
    ("a b a b", "a b a b "),
])
def test_automaton_equals_a_regular_expression(spark, template, pattern):
    rng = random.Random(9)
    texts = [" ".join(rng.choice("abcde") for _ in range(rng.randrange(30))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: [(m.first_word, m.last_word) for m in r.matches] for r in licenses.find_licenses(docs, [], [("x", template)]).collect()}
    for i, text in enumerate(texts):
        words = text.split()
        # The longest match from each word, among all ways to match.
        want = []
        for first in range(len(words)):
            ends = [last for last in range(first, len(words)) if re.fullmatch(pattern, "".join(w + " " for w in words[first:last + 1]))]
            want += [(first, max(ends))] if ends else []
        assert got[i] == want


def test_license_texts_match_only_with_all_mandatory_words(spark):
    texts = []
    for _, template in GRANTS:
        whole = re.sub(r"<\d+>", "Some Holders", re.sub(r"[\[\]]", " ", template))
        texts += [whole, re.sub(r"<\d+>", "", re.sub(r"\[[^\]]*\]", "", template)), "# " + "\n# ".join(whole.upper().split(" "))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in licenses.find_licenses(docs).collect():
        assert GRANTS[r.doc_id // 3][0] in {m.label for m in r.matches if m.kind == "grant"}
    mit = next(text for _, text in GRANTS if "merge" in text)
    changed = spark.createDataFrame([(1, mit.replace("merge", "sell")), (2, mit.split("IN NO EVENT")[0])], "doc_id bigint, text string")
    one, two = licenses.find_licenses(changed).orderBy("doc_id").collect()
    assert not one.matches and [m.label for m in two.matches] == ["mit"]


@pytest.mark.parametrize("template", ["<3> a", "[a]", "a ]", "[a", ""])
def test_templates_without_a_first_word_are_refused(template):
    with pytest.raises(ValueError):
        licenses.compile_templates([template])


def test_empty_table(spark):
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
