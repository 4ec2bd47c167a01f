"""Finding benchmark passages in training documents.

A passage may have been reformatted or lightly edited, so equal strings are
not enough.  Edits have a budget: a window of a benchmark item within that
many edits of a piece of text must share a known number of character q-grams
with it, all near one diagonal (the q-gram lemma).  Counting shared q-grams in
overlapping diagonal bands leaves few regions, and a banded alignment decides
those exactly.

Long windows find passages with many edits, short ones find parts of an item:
every unedited passage of ``SHORTEST`` bytes contains a whole short window.

Letters are compared without case (A-Z), and any run of punctuation or white
space counts as one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.storage import Scratch, read_table, unused_name

#: Letters of a q-gram, as many as fit a 64-bit number.
Q = 8
#: The shortest part of an item that is surely found, in folded bytes; 13 words are seldom shorter.
SHORTEST = 64
#: Items are searched in windows of this many bytes, each overlapping the next by half,
WINDOW = 120
#: and in short ones, so close that any ``SHORTEST`` bytes contain one.
SHORT_WINDOW = 48
#: Edits allowed, as a share of a window.
EDITS = 0.08
#: Width of a diagonal band; bands start at every half width.
BAND = 32
#: Documents are read in pieces of so many bytes, benchmark items in blocks of so many.
PIECE_BYTES = 1 << 18
BLOCK_BYTES = 1 << 23
#: Regions aligned at once.
REGIONS = 4096
#: Counters for the shared q-grams of items and diagonals.
COUNTERS = 1 << 20

_FOLDED = np.full(256, 32, dtype=np.uint8)
_FOLDED[48:58] = np.arange(48, 58)
_FOLDED[97:123] = _FOLDED[65:91] = np.arange(97, 123)
_FOLDED[128:] = np.arange(128, 256)


def folded(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``data`` folded for comparison, and where each remaining byte came from."""
    plain = _FOLDED[data]
    space = plain == 32
    space[1:] &= space[:-1]
    if len(space):
        space[0] = plain[0] == 32
    kept = np.flatnonzero(~space)
    return plain[kept], kept


def _grams(plain: np.ndarray) -> np.ndarray:
    """The q-gram at every byte: its eight bytes as one number, spread over all its bits."""
    raw = np.ndarray(max(0, len(plain) - Q + 1), dtype="<u8", buffer=np.ascontiguousarray(plain).data, strides=(1,)) \
        if len(plain) >= Q else np.empty(0, dtype=np.uint64)
    return raw * np.uint64(0x9E3779B97F4A7C15)


class Passages:
    """The q-grams of some benchmark items and the windows they lie in, ready for lookup."""

    def __init__(self, items: list[tuple[int, str]]):
        texts = [(item_id, folded(np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8))[0]) for item_id, text in items]
        texts = [(item_id, plain) for item_id, plain in texts if len(plain) >= Q]
        begins = np.cumsum([0, *(len(plain) for _, plain in texts)])
        self.windows: list[tuple[int, np.ndarray]] = []
        #: For long and short windows: number of the first, and where each starts and has its last q-gram in the joined items.
        self.layers: list[tuple[int, np.ndarray, np.ndarray]] = []
        for size, stride in ((WINDOW, WINDOW // 2), (SHORT_WINDOW, SHORTEST - SHORT_WINDOW + 1)):
            first, starts = len(self.windows), []
            for (item_id, plain), begin in zip(texts, begins):
                last = max(0, len(plain) - size)
                if last or size == WINDOW:
                    for start in sorted({*range(0, last, stride), last}):
                        starts.append(begin + start)
                        self.windows.append((item_id, plain[start:start + size]))
            starts = np.array(starts, dtype=np.int64)
            self.layers.append((first, starts, starts + np.array([len(plain) - Q for _, plain in self.windows[first:]], dtype=np.int64)))
        lengths = np.array([len(plain) for _, plain in self.windows], dtype=np.int64)
        self.budget = (lengths * EDITS).astype(np.int64)
        #: The q-gram lemma: so many shared q-grams at least.
        self.least = np.maximum(1, lengths - Q + 1 - Q * self.budget)
        #: The least of these for each item.
        self.enough = np.full(len(texts), WINDOW)
        if texts:
            starts = np.concatenate([starts for _, starts, _ in self.layers])
            np.minimum.at(self.enough, np.searchsorted(begins, starts, side="right") - 1, self.least)
        found = [_grams(plain) for _, plain in texts]
        gram = np.concatenate(found or [np.empty(0, dtype=np.uint64)])
        order = np.argsort(gram, kind="stable")
        self.distinct, self.first, self.many = np.unique(gram[order], return_index=True, return_counts=True)
        self.item = np.repeat(np.arange(len(texts)), [len(x) for x in found])[order]
        self.place = (np.arange(len(gram)) + (Q - 1) * np.repeat(np.arange(len(texts)), [len(x) for x in found]))[order]
        self.filter = np.zeros(1 << 22, dtype=bool)
        self.filter[self.distinct >> np.uint64(42)] = True

    def _promising(self, at: np.ndarray, entry: np.ndarray) -> np.ndarray:
        """Which shared q-grams lie near a diagonal of their item that has enough for any window."""
        # A window's band touches three half widths of its item's diagonals.  Counters shared by chance only add.
        near = (self.item[entry] * 0x9E3779B1 + (at - self.place[entry]) // (BAND // 2)) % COUNTERS
        count = np.bincount(near, minlength=COUNTERS)
        three = count + np.roll(count, -1) + np.roll(count, -2)
        most = np.maximum(np.maximum(three, np.roll(three, 1)), np.roll(three, 2))
        return most[near] >= self.enough[self.item[entry]]

    def regions(self, plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows and diagonals of the bands with enough shared q-grams."""
        if not self.windows:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        grams = _grams(plain)
        at = np.flatnonzero(self.filter[grams >> np.uint64(42)])
        place = np.searchsorted(self.distinct, grams[at])
        known = self.distinct[np.minimum(place, len(self.distinct) - 1)] == grams[at]
        at, first, many = at[known], self.first[place[known]], self.many[place[known]]
        entry = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
        at = np.repeat(at, many)
        promising = self._promising(at, entry)
        at, place = at[promising], self.place[entry[promising]]
        half = BAND // 2
        keys = []
        for number, starts, ends in self.layers:
            low = np.searchsorted(ends, place)
            many = np.maximum(np.searchsorted(starts, place, side="right") - low, 0)
            window = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            diagonal = np.repeat(at - place, many) + starts[window]
            keys.append((window + number) * (1 << 40) + diagonal // half + (1 << 20))
        key, count = np.unique(np.concatenate(keys), return_counts=True)
        # A band covers two half widths: this one and the next.
        count[:-1] += np.where(np.diff(key) == 1, count[1:], 0)
        window, band = key >> 40, (key & ((1 << 40) - 1)) - (1 << 20)
        enough = count >= self.least[window]
        return window[enough], band[enough] * half


def align(patterns: list[np.ndarray], text: np.ndarray, low: np.ndarray, high: np.ndarray, diagonal: np.ndarray,
          budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Edits and end in ``text`` of the best alignment of each whole pattern with ``text[low:high]``
    that starts in the band at ``diagonal``, exact up to ``budget`` edits."""
    shift = np.arange(-budget, BAND + budget + 1)
    lengths = np.array([len(pattern) for pattern in patterns])
    blocked = int(lengths.max()) + 1
    letters = np.zeros((blocked, len(patterns), 1), dtype=np.uint8)
    for k, pattern in enumerate(patterns):
        letters[:len(pattern), k, 0] = pattern
    low, high = low[:, None], high[:, None]
    cost = np.zeros((len(patterns), len(shift)), dtype=np.int64)
    for k in range(blocked - 1):
        at = diagonal[:, None] + k + shift
        inside = (at >= low) & (at < high)
        step = cost + np.where(inside, text[np.where(inside, at, 0)] != letters[k], blocked)
        np.minimum(step[:, :-1], cost[:, 1:] + 1, out=step[:, :-1])
        step[:, -1] = np.minimum(step[:, -1], blocked)
        step = np.minimum.accumulate(step - shift, axis=1) + shift
        cost = np.where(lengths[:, None] > k, step, cost)
    best = cost.argmin(axis=1)
    return cost[np.arange(len(cost)), best], diagonal + lengths + shift[best]


def _pieces(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``PIECE_BYTES``; a longer text is a range of its own."""
    ends = np.cumsum([len(text.as_buffer()) if text.is_valid else 0 for text in column])
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PIECE_BYTES, side="right")))
        yield start, stop
        start = stop


def _hits(passages: Passages, plain: np.ndarray, limits: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(row, window, end, edits) of the windows found in the texts that ``limits`` cut ``plain`` into."""
    window, diagonal = passages.regions(plain)
    # A region may touch the next texts: look in each it overlaps.
    low = np.searchsorted(limits, np.maximum(diagonal, 0), side="right") - 1
    reach = np.clip(diagonal + BAND + WINDOW, 0, len(plain) - 1)
    many = np.minimum(np.searchsorted(limits, reach, side="right") - 1, len(limits) - 2) - low + 1
    region = np.repeat(np.arange(len(window)), many)
    row = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
    for start in range(0, len(region), REGIONS):
        rows, regions = row[start:start + REGIONS], region[start:start + REGIONS]
        windows = window[regions]
        edits, end = align([passages.windows[w][1] for w in windows], plain, limits[rows], limits[rows + 1],
                           diagonal[regions], int(passages.budget[windows].max()))
        near = np.flatnonzero(edits <= passages.budget[windows])
        yield from zip(rows[near].tolist(), windows[near].tolist(), (end - limits[rows])[near].tolist(), edits[near].tolist())


def _search(batches: Iterator[pa.RecordBatch], passages: Passages) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, rows = batch.column("doc_id").to_pylist(), []
        column = batch.column("text").cast(pa.binary())
        for start, stop in _pieces(column):
            texts = [text.as_py() or b"" for text in column[start:stop]]
            data = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
            begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
            plain, source = folded(data)
            limits = np.searchsorted(source, begins)
            found: dict[tuple[int, int], tuple[int, int, int]] = {}
            for row, window, end, edits in _hits(passages, plain, limits):
                item, pattern = passages.windows[window]
                first, last = max(0, end - len(pattern)), min(end, int(limits[row + 1] - limits[row]))
                old = found.get((row, item), (first, last, edits))
                found[row, item] = (min(old[0], first), max(old[1], last), min(old[2], edits))
            for (row, item), (first, last, edits) in found.items():
                base = limits[row]
                spans = [int(source[base + x] - begins[row]) for x in (first, last - 1)]
                whole = texts[row]
                characters = [len(whole[:x].decode("utf-8", "ignore")) for x in (spans[0], spans[1] + 1)]
                rows.append((ids[start + row], item, *characters, edits))
        names = ["doc_id", "item_id", "start", "end", "edits"]
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in ``documents``: doc_id, item_id, start, end, edits.

    One row for each document and item; start and end (code points, end
    exclusive) span all its windows found there, and edits are those of the
    closest one.  Any part of an item of at least ``SHORTEST`` folded bytes is
    found if copied unedited.  Null and empty texts hold nothing and items shorter than a
    q-gram are not searched.  Repeated documents each give their rows.  Items
    are read in blocks of bounded size, each compared with all documents.
    """
    scratch = Scratch(documents.sparkSession, "contamination")
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id bigint, item_id bigint, start bigint, end bigint, edits bigint"

    def search(items: list[tuple[int, str]]) -> DataFrame:
        passages = documents.sparkSession.sparkContext.broadcast(Passages(items))
        return scratch.write(texts.mapInArrow(lambda batches: _search(batches, passages.value), schema), "found")

    found, block, size = [], [], 0
    for item in benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct().toLocalIterator():
        block.append((item["item_id"], item["text"]))
        size += len(item["text"])
        if size >= BLOCK_BYTES:
            found.append(search(block))
            block, size = [], 0
    if block or not found:
        found.append(search(block))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark passage.  Texts are told apart by
    their hash, so a null or repeated doc_id neither saves nor condemns a row."""
    text, found = F.xxhash64(F.col("text").cast("string")), unused_name(documents, "found")
    passages = find_passages(documents.select(text.alias("doc_id"), F.col("text")), benchmark)
    named = documents.withColumn(found, text)
    return named.join(passages.select(F.col("doc_id").alias(found)).distinct(), found, "left_anti").select(documents.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the place."""
    return find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
