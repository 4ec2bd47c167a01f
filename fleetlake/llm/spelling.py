"""Grouping spelling variants of a corpus's words.

Two words are near if one code point inserted, deleted or replaced turns one into
the other.  Every beginning of a word is a node of the trie of words, every ending
one of the trie of reversed words.  Leaving out the code point at each position of
a word gives pairs of a prefix node and a suffix node; cutting between code points
gives such pairs too.  Words with one skipping pair in common differ by a replaced code
point, and a skipping pair that equals another word's cutting pair means an insertion.
So exact neighbours meet on pairs of integers, whatever the length of the words.

A node's number is a 64-bit hash of its path, which every task computes alike.
Words that share a pair differ in one code point only, so no group is larger than
the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.storage import Scratch
from fleetlake.llm.words import byte_sums, sum_hashes

#: A word: letters of the Latin alphabet, with those of Western European languages.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
MIN_LETTERS = 5
MIN_COUNT = 3
#: How many times as frequent as a word its form must be.
RATIO = 2
_ROWS = 500_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column | str) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def count_words(documents: DataFrame) -> DataFrame:
    """word and n, its number of occurrences in all texts; only A-Z is lower-cased."""
    found = documents.select(F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(LETTERS), F.lit(0))).alias("found"))
    return found.groupBy(lower_ascii("found").alias("word")).agg(F.count(F.lit(1)).alias("n"))


def node_pairs(words: list[bytes]) -> tuple[np.ndarray, ...]:
    """Word number, prefix node, suffix node, whether the pair skips a code point (or
    cuts between two), and whether an insertion there counts: one of several equal
    neighbours gives the same word wherever it is left out, so only the first does."""
    data = np.frombuffer(b"\n".join([*words, b""]), dtype=np.uint8)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    sums = byte_sums(data)
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    after = np.append(begins[1:], len(data))
    word = np.searchsorted(ends, begins)
    points = sum_hashes(sums, begins, after)
    inside = begins != ends[word]
    first = np.append(True, points[1:] != points[:-1])
    skip = (word[inside], sum_hashes(sums, starts[word], begins)[inside], sum_hashes(sums, after[inside], ends[word][inside]),
            np.ones(inside.sum(), dtype=bool), first[inside])
    cut = (word, sum_hashes(sums, starts[word], begins), sum_hashes(sums, begins, ends[word]),
           np.zeros(len(word), dtype=bool), np.zeros(len(word), dtype=bool))
    return tuple(np.concatenate(both) for both in zip(skip, cut))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("word").cast(pa.binary()).to_pylist()
        sizes = np.cumsum([len(word) for word in words])
        first = 0
        while first < len(words):
            last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + _ROWS // 2, "right")))
            word, prefix, suffix, skips, inserts = node_pairs(words[first:last])
            number, n = (batch.column(c).to_numpy()[first:last][word] for c in ("number", "n"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (prefix.view(np.int64), suffix.view(np.int64), n, -number, skips, inserts)],
                names=["prefix", "suffix", "n", "place", "skips", "inserts"])
            first = last


def near_words(numbered: DataFrame) -> DataFrame:
    """Per word with near words: place, n_near and best, its most frequent near word as
    (n, place), ties to the smaller number.  ``numbered`` has word, n and number; a
    place is a number with its sign turned, so that the greatest pair is the best."""
    pairs = numbered.mapInArrow(_pairs, "prefix bigint, suffix bigint, n bigint, place bigint, skips boolean, inserts boolean")
    groups = (pairs.groupBy("prefix", "suffix")
              .agg(F.sort_array(F.collect_list(F.when(F.col("skips"), F.struct("n", "place", "inserts"))), asc=False).alias("longer"),
                   F.max(F.when(~F.col("skips"), F.struct("n", "place"))).alias("shorter"))
              .where((F.size("longer") > 1) | ((F.size("longer") == 1) & F.col("shorter").isNotNull())))
    key = lambda word: F.struct(word["n"].alias("n"), word["place"].alias("place"))
    groups = groups.withColumn("inserting", F.filter("longer", lambda w: w["inserts"]))
    replaced = groups.select(
        "shorter", F.size("longer").alias("many"), key(F.get("longer", F.lit(0))).alias("top"),
        F.when(F.size("longer") > 1, key(F.get("longer", F.lit(1)))).alias("second"), F.explode("longer").alias("own"))
    meets = F.col("own.inserts") & F.col("shorter").isNotNull()
    replaced = replaced.select(
        F.col("own.place").alias("place"), (F.col("many") - 1 + meets.cast("int")).alias("near"),
        F.array_max(F.array(F.when(F.col("top.place") == F.col("own.place"), F.col("second")).otherwise(F.col("top")),
                            F.when(meets, F.col("shorter")))).alias("best"))
    inserted = (groups.where(F.col("shorter").isNotNull() & (F.size("inserting") > 0))
                .select("shorter.place", F.size("inserting").alias("near"), key(F.get("inserting", F.lit(0))).alias("best")))
    return (replaced.where(F.col("near") > 0).unionByName(inserted)
            .groupBy("place").agg(F.sum("near").alias("n_near"), F.max("best").alias("best")))


def _roots(scratch: Scratch, forms: DataFrame) -> DataFrame:
    """number and root for every word with a form, by doubling the steps looked ahead.
    A form is at least twice as frequent as its word, so chains are short."""
    roots, turn = scratch.write(forms.select("number", F.col("form_number").alias("root")), "roots"), 0
    while True:
        ahead = roots.select(F.col("number").alias("root"), F.col("root").alias("further"))
        farther = roots.join(ahead, "root", "left")
        if farther.where(F.col("further").isNotNull()).isEmpty():
            return roots
        turn += 1
        roots = scratch.write(farther.select("number", F.coalesce("further", "root").alias("root")), f"roots-{turn}")


def group_variants(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                   ratio: int = RATIO) -> DataFrame:
    """One row per word with ``min_letters`` code points and ``min_count`` occurrences: word,
    n, n_near (its near words), form, form_n and root.

    A word's form is its most frequent near word (ties: the first in code-point order),
    if that has ``ratio`` times its occurrences, else null; root is where following
    forms ends.  Null and empty texts have no words.  Repeated rows count each time,
    and other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that following forms ends")
    scratch = Scratch(documents.sparkSession, "spelling")
    words = count_words(documents).where((F.length("word") >= min_letters) & (F.col("n") >= min_count))
    # Numbered in code-point order and written, so that a number stays with its word.
    numbered = scratch.write(scratch.write(words, "words").orderBy("word").withColumn("number", F.monotonically_increasing_id()), "numbered")
    near = scratch.write(near_words(numbered).select((-F.col("place")).alias("number"), "n_near", F.col("best.n").alias("best_n"),
                                                     (-F.col("best.place")).alias("best_number")), "near")
    known = numbered.join(near, "number", "left")
    forms = known.where(F.col("best_n") >= ratio * F.col("n")).select("number", F.col("best_number").alias("form_number"), F.col("best_n").alias("form_n"))
    linked = forms.join(_roots(scratch, forms), "number")
    name = lambda number, word: numbered.select(F.col("number").alias(number), F.col("word").alias(word))
    linked = linked.join(name("form_number", "form"), "form_number").join(name("root", "root_word"), "root")
    return (known.join(linked.select("number", "form", "form_n", "root_word"), "number", "left")
            .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form", "form_n",
                    F.coalesce("root_word", "word").alias("root")))
