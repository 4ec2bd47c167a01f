"""Finding license wording in documents.

A template is license text with optional and replaceable regions.  All templates
are compiled into one automaton over words, which accepts a stretch of text if
its mandatory wording matches exactly.  The automaton starts at every word of a
block of texts at once and keeps the places that are still matching, so common
first words cost little.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.license_templates import GRANTS, PHRASES
from fleetlake.llm.storage import read_table, ship_package
from fleetlake.llm.words import span_hashes, text_blocks, word_spans

#: Bytes between words: ASCII other than letters and digits.
_GAPS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
_PIECE = re.compile(r"\[|\]|<\d+>|[0-9A-Za-z]+")
#: Stands for any word in a transition, and for the end of a text among words.
_ANY, _END = np.uint64(0), np.uint64(1)
_MATCH = pa.struct([("label", pa.string()), ("kind", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64())])


def _hashes(words: Sequence[str]) -> np.ndarray:
    data = np.frombuffer("\n".join([*words, ""]).encode(), dtype=np.uint8)
    return span_hashes(data, *word_spans(data, _GAPS), lower=True)


@dataclass
class Automaton:
    """Transitions of state s: ``word`` and ``target`` from ``first[s]`` to ``first[s + 1]``.
    State 0 begins every template; ``accepts`` names the template a state completes, or -1."""

    first: np.ndarray
    word: np.ndarray
    target: np.ndarray
    accepts: np.ndarray


def _steps(template: str) -> tuple[list[str | None], list[set[int]]]:
    """The words of a template (None: any word), and the places that each place may skip to."""
    words: list[str | None] = []
    skips: list[tuple[int, int]] = []
    opened = []
    for piece in _PIECE.findall(template):
        if piece == "[":
            opened.append(len(words))
        elif piece == "]":
            if not opened:
                raise ValueError(f"no [ before a ] in template: {template}")
            skips.append((opened.pop(), len(words)))
        elif piece[0] == "<":
            after = len(words) + int(piece[1:-1])
            skips += [(place, after) for place in range(len(words), after)]
            words += [None] * (after - len(words))
        else:
            words.append(piece)
    if opened:
        raise ValueError(f"no ] after a [ in template: {template}")
    reach = [{place} for place in range(len(words) + 1)]
    for place in reversed(range(len(words))):
        reach[place].update(*(reach[to] for at, to in skips if at == place and to > place))
    if len(words) in reach[0] or any(words[place] is None for place in reach[0]):
        raise ValueError(f"a template must begin with a word: {template}")
    return words, reach


def compile_templates(templates: Sequence[str]) -> Automaton:
    edges: list[list[tuple[np.uint64, int]]] = [[]]
    accepts = [-1]
    for number, template in enumerate(templates):
        words, reach = _steps(template)
        hashes = iter(_hashes([w for w in words if w is not None]))
        symbols = [_ANY if w is None else next(hashes) for w in words]
        base = len(edges)
        for place, ahead in enumerate(reach):
            edges.append([(symbols[to], base + to + 1) for to in sorted(ahead) if to < len(words)])
            accepts.append(number if len(words) in ahead else -1)
        edges[0] += edges[base]
    flat = [edge for state in edges for edge in state]
    return Automaton(np.append(0, np.cumsum([len(state) for state in edges])), np.array([w for w, _ in flat], dtype=np.uint64),
                     np.array([t for _, t in flat]), np.array(accepts))


def find_templates(words: np.ndarray, automaton: Automaton) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, last word and template of every match, the longest one for each first
    word and template.  ``words`` holds word hashes, and ``_END`` after each text."""
    begin = np.flatnonzero(np.isin(words, automaton.word[:automaton.first[1]]))
    state = np.zeros(len(begin), dtype=np.int64)
    found = [np.empty((3, 0), dtype=np.int64)]
    read = 0
    while len(begin):
        many = automaton.first[state + 1] - automaton.first[state]
        edge = np.repeat(automaton.first[state] - np.cumsum(many) + many, many) + np.arange(many.sum())
        begin = np.repeat(begin, many)
        word = words[begin + read]
        fits = (automaton.word[edge] == word) | ((automaton.word[edge] == _ANY) & (word != _END))
        # Ways through optional words may lead to one state.
        begin, state = np.divmod(np.unique(begin[fits] * len(automaton.accepts) + automaton.target[edge[fits]]), len(automaton.accepts))
        done = automaton.accepts[state] >= 0
        found.append(np.stack([begin[done], np.full(done.sum(), read) + begin[done], automaton.accepts[state[done]]]))
        read += 1
    first, last, template = np.concatenate(found, axis=1)
    order = np.lexsort((-last, template, first))
    first, last, template = first[order], last[order], template[order]
    longest = np.append(True, (np.diff(first) != 0) | (np.diff(template) != 0))[:len(first)]
    return first[longest], last[longest], template[longest]


def _scan(batches: Iterator[pa.RecordBatch], labels: list[str], kinds: list[str], automaton: Automaton) -> Iterator[pa.RecordBatch]:
    labels, kinds = np.array(labels, dtype=object), np.array(kinds, dtype=object)
    for rows, data, text_ends in text_blocks(batches):
        starts, ends = word_spans(data, _GAPS)
        after = np.searchsorted(starts, text_ends)
        words = np.insert(span_hashes(data, starts, ends, lower=True), after, _END)
        first, last, template = find_templates(words, automaton)
        # From here on without the marks between texts.
        text = np.searchsorted(after + np.arange(len(after)), first)
        begin = np.append(0, after)[:-1]
        covered = (np.bincount(first - text, minlength=len(starts) + 1) - np.bincount(last - text + 1, minlength=len(starts) + 1)).cumsum()
        covered = np.append(0, np.cumsum(covered[:-1] > 0))
        matches = pa.StructArray.from_arrays(
            [pa.array(labels[template], pa.string()), pa.array(kinds[template], pa.string()),
             first - text - begin[text], last - text - begin[text]], fields=list(_MATCH))
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(after - begin, pa.int64()), pa.array(covered[after] - covered[begin], pa.int64()),
             pa.ListArray.from_arrays(np.append(0, np.searchsorted(text, np.arange(len(after)), "right")).astype(np.int32), matches)],
            names=["doc_id", "n_words", "n_license_words", "matches"])


def find_licenses(documents: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES,
                  grants: Sequence[tuple[str, str]] = GRANTS) -> DataFrame:
    """One row per document: doc_id, n_words, n_license_words (words in any match) and
    matches (label, kind, first_word, last_word), in text order.

    ``phrases`` and ``grants`` are labelled templates; the kind of a match is phrase
    or grant.  Null and empty texts have no words and no matches.  Each row stands
    alone, so repeated rows and null ids stay as they are; other columns are ignored.
    """
    ship_package(documents.sparkSession)
    templates = [(label, "phrase", text) for label, text in phrases] + [(label, "grant", text) for label, text in grants]
    labels, kinds, texts = map(list, zip(*templates))
    automaton = compile_templates(texts)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(
        lambda batches: _scan(batches, labels, kinds, automaton),
        "doc_id bigint, n_words bigint, n_license_words bigint, "
        "matches array<struct<label: string, kind: string, first_word: bigint, last_word: bigint>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document where licenses are named, which licenses its wording names or grants,
    and the share of its words that is license wording."""
    named = F.filter("matches", lambda m: m["kind"] == "phrase")
    text = lambda matches: F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")
    return (find_licenses(read_table(spark, folder, "documents")).withColumn("named", named)
            .select("doc_id", "n_words", F.size("named").cast("bigint").alias("n_base"),
                    F.array_min(F.col("named")["first_word"]).alias("first_word"),
                    F.array_max(F.col("named")["first_word"]).alias("last_word"),
                    text(F.col("named")).alias("base_labels"), text(F.col("matches")).alias("labels"),
                    F.when(F.col("n_words") > 0, F.col("n_license_words") / F.col("n_words")).otherwise(0.0).alias("score")))
