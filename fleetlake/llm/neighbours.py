"""Approximate nearest neighbours by largest inner product.

A hierarchical k-means tree, fitted on a bounded sample, divides all vectors
into leaves.  A query walks the tree best bin first: a priority queue holds
the branches not taken, and the most promising one is opened next.  How many
leaves a query visits is not guessed but calibrated: visits widen on sample
queries until the recall against brute force is reached.

Spark then brings the queries to the leaves they visit.  A leaf with many
vectors or many queries is divided into cells of bounded size, so a vector
that occurs a million times does not end up in one task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.storage import Scratch, read_table

NEIGHBOURS = 20
#: The most vectors the tree is fitted and calibrated on.
MOST_SAMPLED = 20_000
CALIBRATION_QUERIES = 200
RECALL = 0.97
BRANCHES = 8
LEAF_SIZE = 64
#: The most vectors, and the most queries, compared in one cell.
CELL = 4_096


class KMeansTree:
    """Nodes in arrays: children of a node lie together, leaves are numbered."""

    def __init__(self, sample: np.ndarray, seed: int = 7):
        self.centres: list[np.ndarray] = []   # per inner node: centres of its branches
        self.children: list[list[int]] = []   # per inner node: child node, or -1 - leaf
        self.leaves = 0
        self._random = np.random.default_rng(seed)
        self.root = self._grow(sample)

    def _grow(self, rows: np.ndarray) -> int:
        part = self._split(rows) if len(rows) > LEAF_SIZE else None
        if part is None:
            self.leaves += 1
            return -self.leaves
        centres, nearest = part
        node = len(self.centres)
        self.centres.append(centres)
        self.children.append([])
        self.children[node] = [self._grow(rows[nearest == k]) for k in range(len(centres))]
        return node

    def _split(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        """k-means of ``rows``; None if they cannot be told apart."""
        distinct = np.unique(rows, axis=0)
        if len(distinct) < 2:
            return None
        centres = self._random.permutation(distinct)[:BRANCHES]
        for _ in range(12):
            nearest = _nearest_centre(rows, centres)
            used = np.unique(nearest)
            centres = np.stack([rows[nearest == k].mean(axis=0) for k in used])
        nearest = _nearest_centre(rows, centres)
        used, nearest = np.unique(nearest, return_inverse=True)
        return (centres[used], nearest) if len(used) > 1 else None

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf each row belongs to: the nearest centre at every level."""
        out = np.empty(len(rows), dtype=np.int64)
        todo = [(self.root, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            if node < 0:
                out[at] = -node - 1
            elif len(at):
                nearest = _nearest_centre(rows[at], self.centres[node])
                todo += [(child, at[nearest == k]) for k, child in enumerate(self.children[node])]
        return out

    def best_bins(self, query: np.ndarray, visits: int) -> list[int]:
        """The first ``visits`` leaves of a best-bin-first walk."""
        queue, found = [(0.0, self.root)], []
        while queue and len(found) < visits:
            _, node = heapq.heappop(queue)
            while node >= 0:
                promise = -(self.centres[node] @ query)
                best = int(promise.argmin())
                for k, child in enumerate(self.children[node]):
                    if k != best:
                        heapq.heappush(queue, (float(promise[k]), child))
                node = self.children[node][best]
            found.append(-node - 1)
        return found


def _nearest_centre(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


def inner_products(rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """queries x rows in double precision, summed in order of the components so
    that equal vectors get equal scores wherever they lie."""
    out = np.zeros((len(queries), len(rows)))
    for j in range(rows.shape[1]):
        out += queries[:, j, None] * rows[None, :, j]
    return out


def nearest(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
            neighbours: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, row id and score of the best rows of every query, all queries at once.

    ``ids`` must ascend, so that ties go to the smaller.  Rows with the query's own id are left out.
    """
    scores = inner_products(rows, queries)
    scores[ids == query_ids[:, None]] = -np.inf
    best = np.argsort(-scores, axis=1, kind="stable")[:, :neighbours]
    found, asked = ids[best], np.repeat(query_ids[:, None], best.shape[1], axis=1)
    others = found != asked
    return asked[others], found[others], np.take_along_axis(scores, best, axis=1)[others]


def calibrated_visits(tree: KMeansTree, sample: np.ndarray, recall: float, neighbours: int) -> int:
    """Leaf visits that reach ``recall`` on sample queries, judged by brute force."""
    queries = sample[:CALIBRATION_QUERIES]
    leaf = tree.leaf_of(sample)
    needed = []
    for k, query in enumerate(queries):
        scores = sample @ query
        scores[k] = -np.inf
        best = np.argpartition(-scores, min(neighbours, len(scores) - 1) - 1)[:neighbours] if len(scores) > 1 else []
        order = {name: visit for visit, name in enumerate(tree.best_bins(query, tree.leaves), 1)}
        needed += [order[name] for name in leaf[best]]
    return int(np.quantile(needed, recall, method="higher")) if needed else tree.leaves


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and the vector in double precision, without null, zero or non-finite ones.

    Exact repeats of a row count once.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.select("vec_id", vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).distinct())


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def search(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """The nearest ``vectors`` (vec_id, vector) of each of ``queries`` (likewise).

    Returns query_id, rank, vec_id and score, nearest first and ties to the
    smaller vec_id.  A query is no neighbour of its own.  All vectors must have
    as many components.  Without vectors there are no rows.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "neighbours")
    names = "query_id bigint, rank int, vec_id bigint, score double"
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MOST_SAMPLED).select("vector").toArrow()
    if drawn.num_rows == 0:
        return spark.createDataFrame([], names)
    sample = _matrix(drawn.column("vector").combine_chunks())
    tree = KMeansTree(sample)
    visits = calibrated_visits(tree, sample, recall, neighbours)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = tree.leaf_of(_matrix(batch.column("vector")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=["vec_id", "vector", "leaf"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bins = [tree.best_bins(query, visits) for query in _matrix(batch.column("vector"))]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bins, pa.list_(pa.int64()))],
                                                 names=["vec_id", "vector", "leaves"])

    kind = "vec_id bigint, vector array<double>"
    rows = scratch.write(vectors.select("vec_id", "vector").mapInArrow(assign, f"{kind}, leaf bigint"), "leaves")
    asked = scratch.write(queries.select("vec_id", "vector").mapInArrow(walk, f"{kind}, leaves array<bigint>")
                          .select("vec_id", "vector", F.explode("leaves").alias("leaf")), "queries")
    # At most one row per leaf, and the tree's leaves are bounded by its sample.
    parts = lambda df, name: df.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / CELL).cast("int").alias(name))
    cells = F.broadcast(parts(rows, "row_parts").join(parts(asked, "query_parts"), "leaf"))
    number = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    rows = rows.join(cells, "leaf").select("leaf", number("row_parts").alias("r"), every("query_parts").alias("q"), "vec_id", "vector")
    asked = asked.join(cells, "leaf").select("leaf", every("row_parts").alias("r"), number("query_parts").alias("q"), "vec_id", "vector")

    def compare(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        rows = rows.sort_values("vec_id")
        ids, matrix = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy())
        found = []
        for start in range(0, len(asked), 128):
            part = asked.iloc[start:start + 128]
            best = nearest(ids, matrix, part["vec_id"].to_numpy(), np.stack(part["vector"].to_numpy()), neighbours)
            found.append(pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), best))))
        return pd.concat(found)

    near = (rows.groupBy("leaf", "r", "q").cogroup(asked.groupBy("leaf", "r", "q"))
            .applyInPandas(compare, "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all others."""
    vectors = usable_vectors(read_table(spark, folder, "embeddings"))
    return search(vectors, vectors.where(F.col("vec_id") % 20 == 0))
