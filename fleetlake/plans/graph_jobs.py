"""Network jobs: towns linked by routes, and drivers linked through shared trucks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.columns import route_key
from fleetlake.operators.graph import connected_components, hop_distances
from fleetlake.sources import tables


def route_links(events: DataFrame) -> DataFrame:
    """Distinct (src, dst) town pairs: each route name, normalised, split at its first ' to '."""
    r = route_key(F.col("routeName"))
    at = F.instr(r, " to ")
    return (events.select(r.alias("r"), at.alias("at"))
            .where(F.col("r").isNotNull() & (F.col("at") > 0))
            .select(F.expr("substring(r, 1, at - 1)").alias("src"), F.expr("substring(r, at + 4)").alias("dst"))
            .distinct())


def route_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each town's network: the least town reachable from it, and the network's size."""
    comp = connected_components(route_links(tables.both_event_batches(spark, folder)))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("town"), "component", "size")


def town_hop_distances(spark: SparkSession, folder: str, source: str | None = None) -> DataFrame:
    """Fewest route hops from ``source`` (default: the alphabetically least town) to each reachable town."""
    links = route_links(tables.both_event_batches(spark, folder))
    if source is None:
        row = links.select(F.least("src", "dst").alias("t")).agg(F.min("t")).first()
        source = row[0] if row else None
        if source is None:
            return spark.createDataFrame([], "town string, hops int")
    return hop_distances(links, source.lower()).select(F.col("node").alias("town"),
                                                       F.col("hops").cast("int").alias("hops"))


def driver_truck_components(spark: SparkSession, folder: str) -> DataFrame:
    """Crews: drivers linked through shared trucks, with each crew's least driver
    and its numbers of drivers and trucks.

    Drivers and trucks are nodes of one graph: a node is a kind (0 for drivers,
    1 for trucks) and an id, so the two never collide and drivers come first.
    """
    pairs = (tables.both_event_batches(spark, folder)
             .where(F.col("driverId").isNotNull() & F.col("truckId").isNotNull())
             .select("driverId", "truckId").distinct())
    node = lambda kind, column: F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id"))
    comp = connected_components(pairs.select(node(0, "driverId").alias("src"), node(1, "truckId").alias("dst")))
    is_driver = F.col("node.kind") == 0
    crews = (comp.groupBy("component")
             .agg(F.min(F.when(is_driver, F.col("node.id"))).alias("crew"),
                  F.count(F.when(is_driver, 1)).alias("drivers"),
                  F.count(F.when(~is_driver, 1)).alias("trucks")))
    return (comp.where(is_driver).join(crews, "component")
            .select(F.col("node.id").alias("driverId"), "crew", "drivers", "trucks"))


_TOWN_LINKS_SQL = """
routes AS (SELECT lower(regexp_replace(trim(routeName), '\\s+', ' ', 'g')) AS r
           FROM (SELECT routeName FROM truck_events UNION ALL SELECT routeName FROM truck_events_extra)
           WHERE routeName IS NOT NULL),
pairs AS (SELECT DISTINCT substr(r, 1, position(' to ' IN r) - 1) AS a, substr(r, position(' to ' IN r) + 4) AS b
          FROM routes WHERE position(' to ' IN r) > 0),
links AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
towns AS (SELECT DISTINCT a AS town FROM links)"""

ROUTE_NETWORK_COMPONENTS_SQL = f"""
WITH RECURSIVE {_TOWN_LINKS_SQL},
reach(src, dst) AS (SELECT town, town FROM towns UNION SELECT reach.src, links.b FROM reach JOIN links ON reach.dst = links.a),
comp AS (SELECT src AS town, min(dst) AS component FROM reach GROUP BY src)
SELECT town, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""

TOWN_HOP_DISTANCES_SQL = f"""
WITH RECURSIVE {_TOWN_LINKS_SQL},
s AS (SELECT min(town) AS town FROM towns),
bfs(town, hops) AS (SELECT town, 0 FROM s
                    UNION SELECT links.b, bfs.hops + 1 FROM bfs JOIN links ON bfs.town = links.a
                    WHERE bfs.hops < (SELECT count(*) FROM towns))
SELECT town, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY town
"""

DRIVER_TRUCK_COMPONENTS_SQL = """
WITH RECURSIVE pairs AS (
  SELECT DISTINCT driverId, truckId FROM
    (SELECT driverId, truckId FROM truck_events UNION ALL SELECT driverId, truckId FROM truck_events_extra)
  WHERE driverId IS NOT NULL AND truckId IS NOT NULL),
nodes AS (SELECT DISTINCT 2 * driverId AS a, 2 * truckId + 1 AS b FROM pairs),
links AS (SELECT a, b FROM nodes UNION SELECT b, a FROM nodes),
reach(src, dst) AS (SELECT DISTINCT a, a FROM links
                    UNION SELECT reach.src, links.b FROM reach JOIN links ON reach.dst = links.a),
comp AS (SELECT src, min(dst) AS c FROM reach GROUP BY src),
crews AS (SELECT c, CAST(min(src) FILTER (WHERE src % 2 = 0) / 2 AS BIGINT) AS crew,
                 count(*) FILTER (WHERE src % 2 = 0) AS drivers, count(*) FILTER (WHERE src % 2 <> 0) AS trucks
          FROM comp GROUP BY c)
SELECT CAST(comp.src / 2 AS BIGINT) AS driverId, crews.crew, crews.drivers, crews.trucks
FROM comp JOIN crews ON comp.c = crews.c WHERE comp.src % 2 = 0
"""
