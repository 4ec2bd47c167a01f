"""Finding periodic runs of words, and keeping one period of each.

Generated and scraped texts loop: a log line, a menu or a model's output comes
again and again.  A run is a stretch whose words repeat with some smallest
period and that no neighbouring word extends.

Texts are compared by recompression.  Blocks of one repeated symbol and then
pairs of neighbours, chosen by a random half of the symbols, are replaced by new
symbols, again and again, until few are left.  Equal stretches are replaced
alike but for their edges, so this run-length grammar tells in logarithmic time
how far two places of a text agree.  For each period, places on a grid as wide
as the shortest possible run are compared with the place one period on; every
run covers such a place.  Many texts share one grammar, kept apart by symbols
that occur once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.storage import ship_package
from fleetlake.llm.words import mix, span_hashes, text_blocks, word_spans

MIN_WORDS = 24
MIN_PERIODS = 3
#: Pairs of places compared at a time.
_PAIRS = 1 << 19
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Side:
    """What extending a match needs in one direction: whether a node is the outermost
    child of its parent, its own outermost child, and the equal nodes from it on."""

    step: int
    outer: np.ndarray
    child: np.ndarray
    equal: np.ndarray


@dataclass
class Grammar:
    """Nodes of all levels in one row, the words first.  Nodes of a level with one
    name stand for the same words."""

    name: np.ndarray
    words: np.ndarray
    parent: np.ndarray
    right: Side
    left: Side


def _blocks(level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First members and new names of the blocks of one repeated symbol."""
    first = np.flatnonzero(np.append(True, level[1:] != level[:-1]))
    many = np.diff(first, append=len(level)).astype(np.uint64)
    return first, np.where(many > 1, mix(level[first] + many * _ODD), level[first])


def _pairs(level: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """First members and new names after joining each left symbol to a right one after it."""
    is_left = (mix(level + np.uint64(turn)) & np.uint64(1)).astype(bool)
    joined = np.append(is_left[:-1] & ~is_left[1:], False)
    first = np.flatnonzero(~np.append(False, joined[:-1]))
    after = level[np.minimum(first + 1, len(level) - 1)]
    return first, np.where(joined[first], mix(level[first] * _ODD ^ mix(after)), level[first])


def compress(symbols: np.ndarray) -> Grammar:
    """The grammar of ``symbols``, whose first and last occur once."""
    level, words = symbols, np.ones(len(symbols), dtype=np.int64)
    names, sizes, parents, outers, children, equals = [], [], [], ([], []), ([], []), ([], [])
    lowest = [np.full(len(symbols), -1), np.full(len(symbols), -1)]
    base, turn = 0, 0
    while True:
        first, renamed = _blocks(level) if turn % 2 == 0 else _pairs(level, turn)
        turn += 1
        done = len(level) <= 16 or turn > 400
        if len(first) == len(level) and not done:
            continue
        last = np.append(first[1:], len(level)) - 1
        many = last - first + 1
        up = np.repeat(np.arange(len(first)), many)
        place = np.arange(len(level))
        in_block = turn % 2 == 1
        names.append(level)
        sizes.append(words)
        parents.append(place + base if done else up + base + len(level))
        for side, edge, way in ((0, last, 1), (1, first, -1)):
            outers[side].append(np.zeros(len(level), bool) if done else place == (last if side else first)[up])
            children[side].append(lowest[side])
            equals[side].append(way * (edge[up] - place) + 1 if in_block else np.ones(len(level), dtype=np.int64))
        if done:
            break
        lowest = [first + base, last + base]
        base += len(level)
        level, words = renamed, np.add.reduceat(words, first)
    right, left = (Side(step, *(np.concatenate(x[side]) for x in (outers, children, equals))) for side, step in ((0, 1), (1, -1)))
    return Grammar(np.concatenate(names), np.concatenate(sizes), np.concatenate(parents), right, left)


def common_words(grammar: Grammar, a: np.ndarray, b: np.ndarray, side: Side) -> np.ndarray:
    """How many words agree from each place in ``a`` and its partner in ``b`` on."""
    name, parent = grammar.name, grammar.parent
    found, asked = np.zeros(len(a), dtype=np.int64), np.arange(len(a))
    while len(asked):
        same = name[a] == name[b]
        climb = same & side.outer[a] & side.outer[b] & (name[parent[a]] == name[parent[b]])
        many = np.where(same & ~climb, np.minimum(side.equal[a], side.equal[b]), 0)
        found[asked] += many * grammar.words[a]
        a, b = (np.where(climb, parent[x], np.where(same, x + side.step * many, side.child[x])) for x in (a, b))
        open_ = a >= 0
        asked, a, b = asked[open_], a[open_], b[open_]
    return found


def _grid(first: np.ndarray, many: np.ndarray, min_words: int, min_periods: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places to compare, with their periods, for texts of ``many`` words from ``first`` on."""
    most = np.where(many >= min_words, many // min_periods, 0)
    text = np.repeat(np.arange(len(many)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    width = np.maximum((min_periods - 1) * period, min_words - period)
    places = -((period - many[text]) // width)
    total = np.cumsum(places)
    begin = 0
    while begin < len(text):
        end = max(begin + 1, int(np.searchsorted(total, (total[begin - 1] if begin else 0) + _PAIRS, "right")))
        n = places[begin:end]
        number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(first[text[begin:end]], n) + number * np.repeat(width[begin:end], n), np.repeat(period[begin:end], n)
        begin = end


def runs_in(words: np.ndarray, texts: np.ndarray, min_words: int = MIN_WORDS,
            min_periods: int = MIN_PERIODS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run, by start and period.  ``words`` holds one
    hash per word and ``texts`` the number of words of each text in turn."""
    after = np.cumsum(texts)
    gaps = mix(np.arange(1, len(texts) + 2, dtype=np.uint64) * _ODD)
    symbols = np.insert(words, np.append(0, after), gaps)
    shift = np.arange(1, len(texts) + 1)
    grammar = None
    found = []
    for place, period in _grid(after - texts + shift, texts, min_words, min_periods):
        alike = symbols[place] == symbols[place + period]
        place, period = place[alike], period[alike]
        if len(place):
            grammar = grammar or compress(symbols)
            start = place - common_words(grammar, place - 1, place + period - 1, grammar.left)
            end = place + period + common_words(grammar, place, place + period, grammar.right)
            long = end - start >= np.maximum(min_words, min_periods * period)
            found.append(np.stack([start, end, period])[:, long])
    start, end, period = np.concatenate(found, axis=1) if found else np.empty((3, 0), dtype=np.int64)
    # A multiple of a run's period finds the same stretch again.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.append(True, (np.diff(start) != 0) | (np.diff(end) != 0))[:len(start)]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    start, end, period = start[order], end[order], period[order]
    text = np.searchsorted(after + shift, start)
    return start - shift[text], end - shift[text], period


def _collapse(batches: Iterator[pa.RecordBatch], min_words: int, min_periods: int) -> Iterator[pa.RecordBatch]:
    for rows, data, text_ends in text_blocks(batches):
        starts, ends = word_spans(data)
        after = np.searchsorted(starts, text_ends)
        texts = np.diff(after, prepend=0)
        start, end, period = runs_in(span_hashes(data, starts, ends), texts, min_words, min_periods)
        text = np.searchsorted(after, start, "right")
        runs = pa.StructArray.from_arrays([start - (after - texts)[text], end - start, period], fields=list(_RUN))
        covered = (np.bincount(start + period, minlength=len(starts) + 1) - np.bincount(end, minlength=len(starts) + 1)).cumsum()
        kept = np.flatnonzero(covered[:-1] == 0)
        # Kept words with the byte after each, which becomes a space.
        inside = np.zeros(len(data) + 1, dtype=np.int8)
        np.add.at(inside, starts[kept], 1)
        np.add.at(inside, ends[kept] + 1, -1)
        spaced = data.copy()
        spaced[ends] = 0x20
        spaced = spaced[inside[:-1].cumsum(dtype=np.int8) > 0].tobytes()
        sizes = np.append(0, np.cumsum(ends[kept] - starts[kept] + 1))
        bounds = sizes[np.append(0, np.searchsorted(kept, after))].tolist()
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(texts, pa.int64()),
             pa.ListArray.from_arrays(np.append(0, np.searchsorted(start, after)).astype(np.int32), runs),
             pa.array([spaced[a:max(a, b - 1)] for a, b in zip(bounds, bounds[1:])], pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(documents: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """One row per document: doc_id, n_words, runs (start, length and period in words,
    by start and period) and collapsed, the text with each run cut to its first
    period and single spaces between words.

    A run has at least ``min_words`` words and ``min_periods`` periods.  Null and
    empty texts have no words and no runs, and collapse to an empty text.  Each row
    stands alone, so repeated rows and null ids stay as they are; other columns are
    ignored.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(
        lambda batches: _collapse(batches, min_words, min_periods),
        "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the run with most repetitions (ties: the
    first, then the shorter period), and digests of all runs and of the collapsed text."""
    ratio = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("ratio"), (-r["start"]).alias("start"),
                                                   (-r["period"]).alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (collapse_runs(documents).withColumn("top", F.array_max(ratio))
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("top.start")).alias("start"), "top.length",
                    (-F.col("top.period")).alias("period"),
                    F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
