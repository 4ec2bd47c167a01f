"""Packing documents into training windows with little padding.

Best-fit decreasing: documents longer than a window are first cut into full
windows, and the pieces left over are placed longest first, each into the
open window with the least room that still fits it.  A segment tree indexed
by remaining capacity finds that window.

Best fit looks only at lengths, and there are no more lengths than tokens in
a window.  Spark therefore counts the pieces of each length, the placement
runs once over that table of at most ``window`` rows, and every piece finds
its window from its length and its rank among the pieces of that length.
The result is best-fit decreasing over the whole corpus, not over shards of
it, and no step holds more than one document's tokens.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.storage import Scratch, read_table

WINDOW = 1024
END_OF_DOCUMENT = 0
PIECE_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE rank file in ``folder`` (default: ``TOKENIZER_DIR``).

    The tokenizer's JSON file of the same name lies beside it and names the added tokens.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def load_encoder(path: str):
    import tiktoken
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as f:
        added = {token["content"]: token["id"] for token in json.load(f)["added_tokens"]}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


def token_ids(text: str, path: str) -> list[int]:
    """The ids of a text.  The faster encoder gives up on white space a million
    characters long; the slower one takes any text and gives the same ids."""
    try:
        return load_encoder(path).encode(text, allowed_special="all")
    except ValueError:
        return load_tokenizer(path).encode(text, add_special_tokens=False).ids


class CapacityTree:
    """Which remaining capacities have an open window: a segment tree over
    0..limit whose nodes say whether any capacity below them is present."""

    def __init__(self, limit: int):
        self.size = 1 << (limit + 1).bit_length()
        self.present = [False] * (2 * self.size)

    def mark(self, capacity: int, present: bool) -> None:
        node = self.size + capacity
        self.present[node] = present
        while node > 1:
            node //= 2
            self.present[node] = self.present[2 * node] or self.present[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least capacity of at least ``length`` that is present."""
        node = self.size + length
        if self.present[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.present[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.present[2 * node] else 2 * node + 1
                return node - self.size
            node //= 2
        return None


def best_fit_runs(counts: dict[int, int], window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length, longest first.

    Returns runs (length, first_rank, first_sequence, per_sequence, offset):
    the piece of rank r >= first_rank lies in sequence ``first_sequence +
    (r - first_rank) // per_sequence``, at ``offset + ((r - first_rank) %
    per_sequence) * length``, up to the next run of its length.  Windows that
    have been filled alike are kept as one range, so the work depends on the
    number of lengths and not on the number of pieces.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    tree = CapacityTree(window)
    open_windows: dict[int, list[tuple[int, int]]] = {}  # capacity -> [(first sequence, how many)]
    next_sequence = 0

    def add(capacity: int, first: int, many: int) -> None:
        if capacity and many:
            open_windows.setdefault(capacity, []).append((first, many))
            tree.mark(capacity, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            capacity = tree.tightest(length)
            if capacity is None:
                capacity = window
                first, many = next_sequence, -(-left // (window // length))
                next_sequence += many
            else:
                first, many = open_windows[capacity].pop()
                if not open_windows[capacity]:
                    tree.mark(capacity, False)
            # The tightest window stays the tightest until no further piece fits it.
            each = capacity // length
            placed = min(left, each * many)
            runs.append((length, rank, first, each, window - capacity))
            full, rest = divmod(placed, each)
            add(capacity - each * length, first, full)
            if rest:
                add(capacity - rest * length, first + full, 1)
            used = full + bool(rest)
            add(capacity, first + used, many - used)
            rank, left = rank + placed, left - placed
    return runs


def _tokenize(batches: Iterator[pa.RecordBatch], path: str, window: int,
              keep_ids: bool) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId()
    seen = [0] * (window + 1)
    for batch in batches:
        rows, pieces = [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = np.array([*token_ids(text.as_py() or "", path), END_OF_DOCUMENT], dtype="<u4")
            for start in range(0, len(ids), window):
                piece = ids[start:start + window]
                rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids), task, seen[len(piece)]))
                seen[len(piece)] += 1
                if keep_ids:
                    pieces.append(piece)
        if not rows:
            continue
        columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
        if keep_ids:
            ends = np.cumsum([0, *map(len, pieces)], dtype=np.int32)
            columns.append(pa.ListArray.from_arrays(ends, np.concatenate(pieces).astype(np.int32)))
        yield pa.RecordBatch.from_arrays(columns, names=[*PIECE_COLUMNS, "task", "local_rank", "ids"][:len(columns)])


def pack_documents(documents: DataFrame, tokenizer: str | None = None, window: int = WINDOW,
                   keep_ids: bool = False) -> DataFrame:
    """Cut ``documents`` (doc_id, text) into pieces and place each in a sequence.

    One row per piece: doc_id, start (tokens of its document before it),
    length, ids_crc32, doc_tokens, sequence_id and offset; with ``keep_ids``
    also the piece's token ids.  Every document ends with token 0, so a null
    or empty text is one piece of one token.  Rows that share a doc_id, null
    included, are packed as separate documents.  Other columns are ignored;
    an empty table gives no rows.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "packing")
    path = tokenizer or tokenizer_file()
    schema = _schema([*PIECE_COLUMNS, "task", "local_rank"], keep_ids)
    pieces = scratch.write(
        documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(lambda batches: _tokenize(batches, path, window, keep_ids), schema), "pieces")

    per_task = scratch.write(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "counts")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    # One row per length: at most `window` rows reach the driver.
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    return _place(pieces.join(ranks, ["length", "task"]), best_fit_runs(counts, window), keep_ids)


def _place(pieces: DataFrame, runs: list[tuple[int, int, int, int, int]], keep_ids: bool) -> DataFrame:
    """Look up each piece's run by its length and rank."""
    by_length: dict[int, list[tuple[int, int, int, int]]] = {}
    for length, *run in runs:
        by_length.setdefault(length, []).append(tuple(run))
    table = {length: np.array(rows, dtype=np.int64).T for length, rows in by_length.items()}

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            ranks = batch.column("base").to_numpy() + batch.column("local_rank").to_numpy()
            sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                first_rank, first, each, start = table[int(length)]
                run = np.searchsorted(first_rank, ranks[at], side="right") - 1
                inside = ranks[at] - first_rank[run]
                sequence[at] = first[run] + inside // each[run]
                offset[at] = start[run] + inside % each[run] * length
            columns = {name: batch.column(name) for name in PIECE_COLUMNS}
            columns |= {"sequence_id": pa.array(sequence), "offset": pa.array(offset)}
            if keep_ids:
                columns["ids"] = batch.column("ids")
            yield pa.RecordBatch.from_pydict(columns)

    return pieces.mapInArrow(locate, _schema([*PIECE_COLUMNS, "sequence_id", "offset"], keep_ids))


def _schema(longs: list[str], keep_ids: bool) -> str:
    return ", ".join([*(f"{name} bigint" for name in longs), *["ids array<int>"] * keep_ids])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 1024 tokens, one row per piece."""
    return pack_documents(read_table(spark, folder, "documents"))
