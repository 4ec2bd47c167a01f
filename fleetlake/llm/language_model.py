"""Scoring documents with a language model trained on the corpus.

The model is a maximum-entropy model with a class-factored softmax.  A word's
class follows from its first letters, so unseen words have one too.  The class
is predicted from hashed features of the words before it: the last word, the
last two as an n-gram, and skips over one and two words.  Within its class a
word has its add-one share of the training counts.

The buckets for histories grow with the square root of the corpus, as far as
models that every task holds can: 8,192 up to 67 million words, half a million
at 275 billion.

Training is spread over the cluster.  Each round takes its own part of the
training documents; every task starts from the shared weights, follows the
gradient over its documents, and the changes are averaged.  The counts cover
all training documents, and all are learned from once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.storage import Scratch, read_table
from fleetlake.llm.words import fold_case, mix, span_hashes, word_spans

CLASSES = 64
#: The least number of buckets that histories are hashed into.
LEAST_BUCKETS = 8_192
#: Buckets of weights that travel together after a round.
BLOCK = 512
FEATURES = 4
ROUNDS = 3
BATCH = 8_192
RATE = 0.5
#: Words whose counts are sent to every task; the counts of all others are joined.
FREQUENT = 1 << 18
#: The end of a document counts as a word of its own, in the first class.
END = np.uint64(0x5EED)


def tokens(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and classes of the words of ``text`` and of its end."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    starts, ends = word_spans(data)
    first = fold_case(data[starts]).astype(np.uint64)
    second = fold_case(data[np.minimum(starts + 1, ends - 1)]).astype(np.uint64)
    classes = mix(first * np.uint64(256) + second) % np.uint64(CLASSES - 1) + np.uint64(1)
    return np.append(span_hashes(data, starts, ends, lower=True), END), np.append(classes, np.uint64(0)).astype(np.int64)


def buckets_for(tokens: int) -> int:
    """The number of buckets for a corpus: a power of two, the square root of its tokens or more."""
    return max(LEAST_BUCKETS, 1 << (max(0, tokens - 1).bit_length() + 1) // 2)


def history(words: np.ndarray, buckets: int) -> np.ndarray:
    """Feature buckets of each word's history, words x FEATURES."""
    padded = np.concatenate((np.zeros(3, dtype=np.uint64), words))
    one, two, three = padded[2:-1], padded[1:-2], padded[:-3]
    mixed = [one, mix(one) + two, two + np.uint64(2), three + np.uint64(3)]
    return np.stack([mix(x) % np.uint64(buckets) for x in mixed], axis=1).astype(np.int64)


def class_chances(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Softmax over the classes for each row of ``features``; the last weights are for every word."""
    logits = weights[features[:, 0]]
    for k in range(1, FEATURES):
        logits += weights[features[:, k]]
    logits += weights[-1]
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def descend(weights: np.ndarray, features: np.ndarray, classes: np.ndarray, rate: float) -> None:
    """One gradient step on a batch, in place; frequent features take the mean of their gradients' sum."""
    slope = class_chances(weights, features)
    slope[np.arange(len(classes)), classes] -= 1
    flat = features.ravel()
    order = np.argsort(flat, kind="stable")
    flat, word = flat[order], order // FEATURES
    start = np.flatnonzero(np.append(True, flat[1:] != flat[:-1]))
    many = np.diff(start, append=len(flat))
    sums = _sums_of_runs(slope, word, start, many)
    weights[flat[start]] -= (rate * sums / np.sqrt(many[:, None] * len(classes) / 64 + 16)).astype(np.float32)
    weights[-1] -= rate * slope.mean(axis=0)


def _sums_of_runs(rows: np.ndarray, at: np.ndarray, start: np.ndarray, many: np.ndarray) -> np.ndarray:
    """The sum of ``rows[at[start:start + many]]`` for every run.  The second members of all
    runs are added at once, then the third, until few runs are long enough."""
    sums = rows[at[start]]
    longest = np.argsort(-many, kind="stable")
    lengths, done = many[longest], 1
    while (left := int(np.searchsorted(-lengths, -done))) >= 64:
        runs = longest[:left]
        sums[runs] += rows[at[start[runs] + done]]
        done += 1
    for run in longest[:left]:
        sums[run] += rows[at[start[run] + done:start[run] + many[run]]].sum(axis=0)
    return sums


def is_held_out(doc_id: str = "doc_id") -> Column:
    """The seventh of documents that the model does not learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[str | None]:
    for batch in batches:
        for text in batch.column("text"):
            yield text.as_py()


def _gathered(texts: Iterator[str | None], size: int) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Tokenized documents in groups of about ``size`` words."""
    group, words = [], 0
    for text in texts:
        group.append(tokens(text))
        words += len(group[-1][0])
        if words >= size:
            yield group
            group, words = [], 0
    if group:
        yield group


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in _gathered(_texts(batches), 2_000_000):
        words, classes = (np.concatenate(x) for x in zip(*group))
        word, at, many = np.unique(words, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(classes[at].astype(np.int32)), pa.array(many)],
                                         names=["word", "class", "n"])


def _learn(batches: Iterator[pa.RecordBatch], weights: np.ndarray, rate: float) -> Iterator[pa.RecordBatch]:
    """Follow the gradient over this task's documents; one row per block of weights."""
    own, seen = weights.copy(), 0
    for group in _gathered(_texts(batches), BATCH):
        features, classes = np.concatenate([history(words, len(weights) - 1) for words, _ in group]), np.concatenate([c for _, c in group])
        for start in range(0, len(classes), BATCH):
            descend(own, features[start:start + BATCH], classes[start:start + BATCH], rate)
        seen += len(classes)
    if seen:
        change = (own - weights).astype(np.float16)
        blocks = np.array_split(change, len(change) // BLOCK)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array([seen] * len(blocks), pa.int64()),
                                          pa.array([b.tobytes() for b in blocks], pa.binary())], names=["block", "seen", "change"])


def _average(keys: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total, seen = 0.0, 0
    for part in parts:
        for many, change in zip(part["seen"], part["change"]):
            total = total + many * np.frombuffer(change, dtype=np.float16).astype(np.float64)
            seen += many
    yield pd.DataFrame({"block": [keys[0]], "change": [(total / seen).astype(np.float32).tobytes()]})


def train(documents: DataFrame, class_share: np.ndarray, buckets: int, rounds: int = ROUNDS) -> np.ndarray:
    """Class weights learned from all ``documents`` (text), a part of them each round.

    They start from the classes' own log10 shares, which is the model without history.
    """
    weights = np.zeros((buckets + 1, CLASSES), dtype=np.float32)
    weights[-1] = class_share * np.log(10)
    part = F.pmod(F.xxhash64("text"), F.lit(rounds))
    for number in range(rounds):
        shared, rate = documents.sparkSession.sparkContext.broadcast(weights), RATE / (1 + number)
        changes = (documents.where(part == number).select("text")
                   .mapInArrow(lambda batches: _learn(batches, shared.value, rate), "block int, seen bigint, change binary")
                   .groupBy("block").applyInPandas(_average, "block int, change binary"))
        # One row for each block of buckets, already averaged over the tasks.
        blocks = sorted((row["block"], row["change"]) for row in changes.collect())
        if blocks:
            weights = weights + np.concatenate([np.frombuffer(b, dtype=np.float32) for _, b in blocks]).reshape(weights.shape)
    return weights


def _score(batches: Iterator[pa.RecordBatch], model: tuple) -> Iterator[pa.RecordBatch]:
    weights, class_share, known, log_counts = model
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        ids, held_out = batch.column("doc_id"), batch.column("held_out")
        at = 0
        for group in _gathered(_texts([batch]), 4 * BATCH):
            words, classes = (np.concatenate(x) for x in zip(*group))
            features = np.concatenate([history(w, len(weights) - 1) for w, _ in group])
            chance = np.concatenate([
                class_chances(weights, features[s:s + BATCH])[np.arange(len(classes[s:s + BATCH])), classes[s:s + BATCH]]
                for s in range(0, len(classes), BATCH)]).astype(np.float64)
            place = np.minimum(np.searchsorted(known, words), len(known) - 1)
            found = known[place] == words
            owner = np.repeat(np.arange(len(group)), [len(w) for w, _ in group])
            per_document = lambda x: np.bincount(owner, x, minlength=len(group))
            rare_at = np.flatnonzero(~found)
            ends = np.searchsorted(owner[rare_at], np.arange(len(group) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(at, len(group)), held_out.slice(at, len(group)), pa.array(row + np.arange(len(group))),
                 pa.array(np.bincount(owner, minlength=len(group))), pa.array(per_document(found).astype(np.int64)),
                 pa.array(per_document(np.where(found, log_counts[place], 0))),
                 pa.array(per_document(np.log10(np.maximum(chance, 1e-30)) - class_share[classes])),
                 pa.ListArray.from_arrays(ends, words[rare_at].view(np.int64))],
                names=["doc_id", "held_out", "row", "n_tokens", "known", "counted", "chosen", "rare"])
            at += len(group)
            row += len(group)


def _frequency(n: str) -> Column:
    return F.floor(F.log2(F.col(n)) * 16)


def _frequent_from(counts: DataFrame) -> int:
    """The least frequency, on a logarithmic scale of few steps, that at most ``FREQUENT`` words reach."""
    steps = counts.groupBy(_frequency("n").alias("step")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("step")).collect()
    least, words = 1 << 20, 0
    for step in steps:
        words += step["words"]
        if words > FREQUENT:
            break
        least = step["step"]
    return least


def score_documents(documents: DataFrame, held_out: Column | None = None) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score and score, both log10 probabilities of the whole text.

    The base is an add-one word model.  Documents where ``held_out`` holds are
    scored but not learned from.  A null or empty text is its end alone.
    Repeated rows each count and give a row.  Other columns are ignored.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "language-model")
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"),
                             (is_held_out() if held_out is None else held_out).alias("held_out"))
    learned = texts.where(~F.col("held_out"))
    counts = scratch.write(learned.select("text").mapInArrow(_count, "word bigint, class int, n bigint")
                           .groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n")), "counts")
    classes = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    total, distinct = sum(row["n"] for row in classes), sum(row["words"] for row in classes)
    class_share = np.zeros(CLASSES)
    for row in classes:
        class_share[row["class"]] = np.log10(row["n"] + row["words"] + 1)
    frequent = counts.where(_frequency("n") >= _frequent_from(counts)).select("word", "n").toPandas()
    known = frequent["word"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(known)
    log_counts = np.log10(frequent["n"].to_numpy(dtype=np.float64)[order] + 1)
    if not len(known):
        known, order, log_counts = np.zeros(1, dtype=np.uint64), np.zeros(1, dtype=np.int64), np.zeros(1)
    model = spark.sparkContext.broadcast((train(learned, class_share, buckets_for(total)), class_share, known[order], log_counts))

    scored = scratch.write(texts.mapInArrow(
        lambda batches: _score(batches, model.value), "doc_id bigint, held_out boolean, row bigint, n_tokens bigint, "
        "known bigint, counted double, chosen double, rare array<bigint>"), "scored")
    # An unseen word adds log10(0 + 1) = 0, so only counted words need to be found.
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_counted")))
    counted = F.col("counted") + F.coalesce("more_counted", F.lit(0.0))
    return (scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (counted - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (counted + F.col("chosen")).alias("score")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, learned from six sevenths of them."""
    return score_documents(read_table(spark, folder, "documents"))
