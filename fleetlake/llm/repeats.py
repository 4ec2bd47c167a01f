"""Removing passages that repeat across a corpus.

A window of consecutive words is a repeat if the same words also start
earlier, in a smaller doc_id or further up in the same document.  Every word
that a repeated window covers goes; the first occurrence stays.

Sorting the suffix at every word of a corpus is what makes this costly.  Only
some suffixes are needed to meet: in each window the suffix whose first words
hash lowest is its anchor, and equal windows have equal anchors, whatever
surrounds them.  Consecutive windows mostly share one, so they travel as one
run.  The suffixes are divided by their first words, and prefixes that occur
once are dropped.  Within the others, equal runs are repeats as a whole; where
runs with one prefix differ, at the edges of a passage, their windows are
compared one by one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.storage import Scratch, read_table
from fleetlake.llm.words import range_hashes, window_hashes, word_hashes, word_spans

WINDOW = 20
#: Words of a suffix that decide whether it is an anchor, and which group it joins.
PREFIX = 6
#: Above the word number, a place holds a mark of its text, which tells apart
#: rows that share a doc_id.
_PLACE_BITS = 40
#: Documents unpacked at a time.
_ROWS = 100


def _mark(data: bytes) -> int:
    return (zlib.crc32(data) & 0x7FFF) << _PLACE_BITS


def anchor_runs(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of consecutive windows with one anchor: the first window, the
    number of windows, the hash of the anchor's prefix and of all words covered."""
    if len(words) < window:
        none = np.empty(0, dtype=np.int64)
        return none, none, none, none
    prefix = min(PREFIX, window)
    grams = window_hashes(words, prefix)
    inside = np.lib.stride_tricks.sliding_window_view(grams, window - prefix + 1)
    anchor = np.arange(len(inside)) + inside.argmin(axis=1)
    start = np.flatnonzero(np.diff(anchor, prepend=-1))
    many = np.diff(start, append=len(anchor))
    return start, many, grams[anchor[start]].view(np.int64), range_hashes(words, start, start + many + window - 1).view(np.int64)


def _runs(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "place", "many", "prefix", "run"]
    for batch in batches:
        parts, size = [], 0
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            text = text.as_py() or ""
            start, *rest = anchor_runs(word_hashes(text), window)
            if len(start):
                parts.append((np.full(len(start), doc_id), start + _mark(text.encode("utf-8", "surrogatepass")), *rest))
                size += len(start)
            if size > 200_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], names=names)
                parts, size = [], 0
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], names=names)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed for the shuffle, with their marks."""
    for batch in batches:
        data = [(text.as_py() or "").encode("utf-8", "surrogatepass") for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([_mark(x) for x in data], pa.int64()),
             pa.array([zlib.compress(x, 1) for x in data], pa.binary())], names=["doc_id", "mark", "packed"])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            yield batch.slice(start, _ROWS)


def _spans(spans: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths from a list of (start, many)."""
    if not spans.is_valid:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    return tuple(x.to_numpy() for x in spans.values.flatten())


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The single windows of the listed runs."""
    for batch in _slices(batches):
        for doc_id, mark, packed, runs in zip(*(batch.column(n) for n in ("doc_id", "mark", "packed", "runs"))):
            hashes = window_hashes(word_hashes(zlib.decompress(packed.as_py()).decode("utf-8", "surrogatepass")), window)
            start, many = _spans(runs)
            at = np.repeat(start - np.cumsum(many) + many, many) + np.arange(many.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), doc_id.as_py())), pa.array(at + mark.as_py()), pa.array(hashes[at].view(np.int64))],
                names=["doc_id", "place", "window"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        rows = []
        for packed, repeats in zip(batch.column("packed"), batch.column("repeats")):
            text = zlib.decompress(packed.as_py())
            starts, ends = word_spans(np.frombuffer(text, dtype=np.uint8))
            first, many = _spans(repeats)
            edges = np.bincount(first, minlength=len(starts) + 1) - np.bincount(first + many, minlength=len(starts) + 1)
            kept = np.flatnonzero(edges.cumsum()[:-1] == 0)
            rows.append((len(starts), len(starts) - len(kept),
                         b" ".join([text[a:b] for a, b in zip(starts[kept].tolist(), ends[kept].tolist())])))
        n_words, n_removed, kept_text = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(kept_text, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept_text, the kept
    words joined by single spaces.

    Null and empty texts have no words.  Equal rows are one document, so neither
    repeats the other; of different texts under one doc_id, one counts as the
    earlier.  Rows without a doc_id keep all their words and remove none.  Other
    columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "repeats")
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = texts.where(F.col("doc_id").isNotNull())
    runs = known.mapInArrow(lambda batches: _runs(batches, window),
                            "doc_id bigint, place bigint, many bigint, prefix bigint, run bigint")
    # Copies of a row have equal places, so a prefix counts only if it has two.
    shared = runs.groupBy("prefix").agg(F.min(F.struct("doc_id", "place")).alias("low"), F.max(F.struct("doc_id", "place")).alias("high")) \
        .where(F.col("low") != F.col("high")).select("prefix")
    runs = scratch.write(runs.join(shared, "prefix"), "runs")

    first = scratch.write(runs.groupBy("prefix", "run").agg(F.min(F.struct("doc_id", "place", "many")).alias("first")), "first")
    whole = (runs.join(first.select("run", "first"), "run")
             .where(F.struct("doc_id", "place") != F.struct("first.doc_id", "first.place"))
             .select("doc_id", "place", (F.col("many") + window - 1).alias("many")))
    differing = first.groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("prefix")
    by_text = lambda df: df.groupBy("doc_id", F.shiftleft(F.shiftright("place", _PLACE_BITS), _PLACE_BITS).alias("mark"))
    span = F.struct(F.col("place").bitwiseAND((1 << _PLACE_BITS) - 1).alias("start"), "many")
    packed = "doc_id bigint, mark bigint, packed binary"
    unclear = by_text(first.join(differing, "prefix").select("first.*")).agg(F.collect_set(span).alias("runs"))
    single = scratch.write(
        known.mapInArrow(_pack, packed).dropDuplicates(["doc_id", "mark"]).join(unclear, ["doc_id", "mark"])
        .mapInArrow(lambda batches: _windows(batches, window), "doc_id bigint, place bigint, window bigint"), "windows")
    earliest = single.groupBy("window").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    parts = (single.join(earliest, "window").where(F.struct("doc_id", "place") != F.col("first"))
             .select("doc_id", "place", F.lit(window).cast("bigint").alias("many")))

    repeats = by_text(whole.unionByName(parts)).agg(F.collect_set(span).alias("repeats"))
    return (texts.mapInArrow(_pack, packed).join(repeats, ["doc_id", "mark"], "left").select("doc_id", "packed", "repeats")
            .mapInArrow(_cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of words, of removed words, and a digest of what is kept."""
    return (remove_repeats(read_table(spark, folder, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256")))
