"""Graph algorithms on DataFrames: connected components and hop distances.

Both iterate joins and aggregates until nothing changes.  Each round's
result is checkpointed (written to the shared checkpoint folder), which cuts
the growing lineage and keeps a lost executor from replaying all earlier
rounds.  Each round is a few joins and aggregates with map-side partial
minima; components need a number of rounds logarithmic in the component
size, breadth-first distances one round per hop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import ensure_checkpoint_dir

#: Up to this many links (in both directions) a graph is kept in one partition, where joins and
#: aggregates need no shuffle.
FEW_LINKS = 200_000


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Each link in both directions, once, as (a, b)."""
    a, b = F.col(src), F.col(dst)
    both = F.array(F.struct(a.alias("a"), b.alias("b")), F.struct(b.alias("a"), a.alias("b")))
    return edges.select(F.inline(both)).distinct()


def _star_state(links: DataFrame) -> DataFrame:
    """Per node: its least neighbour and its number of neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("low"), F.count(F.lit(1)).alias("degree"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 200) -> DataFrame:
    """(node, component) for every node on an edge; the component is the least
    node reachable from it (itself included).

    Alternating large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", SoCC 2014) rewire each component into
    a star around its least node in a number of rounds logarithmic in the
    component size, whatever its shape.  The graph is a forest of such stars
    once every node with a smaller neighbour has exactly one neighbour.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    named = undirected(edges, src, dst).checkpoint()
    few = named.limit(FEW_LINKS + 1).count() <= FEW_LINKS
    together = lambda df: df.coalesce(1) if few else df
    named = together(named)
    links = named.where(F.col("a") != F.col("b"))
    alone = (named.where(F.col("a") == F.col("b")).join(links.select("a").distinct(), "a", "left_anti")
             .select(F.col("a").alias("node"), F.col("b").alias("component")))
    for _ in range(max_rounds):
        state = _star_state(links)
        settled = state.where((F.col("low") < F.col("a")) & (F.col("degree") > 1)).limit(1).count() == 0
        if settled:
            found = state.select(F.col("a").alias("node"), F.least("a", "low").alias("component"))
            return found.unionByName(alone)
        # Large star: every larger neighbour of a node is linked to the node's least neighbour-or-self.
        local_min = state.select("a", F.least("a", "low").alias("m"))
        large = (links.where(F.col("b") > F.col("a")).join(local_min, "a")
                 .select(F.col("b").alias("src"), F.col("m").alias("dst")))
        large = undirected(large)
        # Small star: a node and its smaller neighbours are linked to the least of them.
        lower = large.where(F.col("b") < F.col("a"))
        low_min = lower.groupBy("a").agg(F.min("b").alias("m"))
        small = lower.join(low_min, "a").select(F.explode(F.array("a", "b")).alias("src"), F.col("m").alias("dst"))
        links = together(undirected(small).where(F.col("a") != F.col("b")).checkpoint())
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


def hop_distances(edges: DataFrame, source, src: str = "src", dst: str = "dst",
                  max_rounds: int = 100_000) -> DataFrame:
    """(node, hops): the fewest links from ``source`` to each reachable node.

    Breadth-first: each round expands the newest frontier by one link and keeps
    only nodes not reached before.  An unknown source gives no rows.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    links = undirected(edges, src, dst).checkpoint()
    reached = links.where(F.col("a") == F.lit(source)).select(F.col("a").alias("node")).distinct() \
        .withColumn("hops", F.lit(0)).checkpoint()
    frontier = reached
    for depth in range(1, max_rounds + 1):
        step = (frontier.select(F.col("node").alias("a")).join(links, "a")
                .select(F.col("b").alias("node")).distinct()
                .join(reached.select("node"), "node", "left_anti")
                .withColumn("hops", F.lit(depth))
                .checkpoint())
        if step.limit(1).count() == 0:
            return reached
        # Only the newest nodes are written each round; now and then all are, to keep the plan short.
        reached, frontier = reached.unionByName(step), step
        if depth % 16 == 0:
            reached = reached.checkpoint()
    raise RuntimeError(f"search did not finish within {max_rounds} rounds")
