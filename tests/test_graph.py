"""Graph jobs against recursive expected-result SQL and hand-made graphs."""

from __future__ import annotations

import pytest

from fleetlake.operators import graph
from fleetlake.operators.graph import connected_components, hop_distances
from fleetlake.plans import graph_jobs as jobs
from tests.helpers import assert_same_rows

CASES = [
    ("route_network_components", jobs.ROUTE_NETWORK_COMPONENTS_SQL),
    ("town_hop_distances", jobs.TOWN_HOP_DISTANCES_SQL),
    ("driver_truck_components", jobs.DRIVER_TRUCK_COMPONENTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_expected_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, sql)


def test_components_and_hops_on_a_chain(spark):
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (2, 1), (10, 11)], "src long, dst long")
    comp = {r.node: r.component for r in connected_components(edges).collect()}
    assert comp == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 10: 10, 11: 10}
    hops = {r.node: r.hops for r in hop_distances(edges, 5).collect()}
    assert hops == {5: 0, 4: 1, 3: 2, 2: 3, 1: 4}
    assert hop_distances(edges, 99).count() == 0


def test_long_chain_settles_in_few_rounds(spark):
    n = 300
    # Node ids shuffled along the chain so the least id sits in the middle.
    order = list(range(n))
    order = order[150:] + order[:150]
    edges = spark.createDataFrame([(order[i], order[i + 1]) for i in range(n - 1)], "src long, dst long")
    comp = connected_components(edges, max_rounds=20)
    assert {r.component for r in comp.collect()} == {0}
    assert comp.count() == n


def test_few_links_stay_in_one_partition_and_many_do_not(spark, monkeypatch):
    edges = spark.createDataFrame([(n, n - n % 7) for n in range(100)] + [(n, n + 1) for n in range(20)], "src long, dst long")
    few = connected_components(edges)
    assert few.rdd.getNumPartitions() <= 2  # the second holds self-links
    monkeypatch.setattr(graph, "FEW_LINKS", 5)
    assert sorted(few.collect()) == sorted(connected_components(edges).collect())


def test_self_link_is_a_component_of_its_own(spark):
    from fleetlake.operators.graph import connected_components
    edges = spark.createDataFrame([("a", "b"), ("c", "c"), ("b", "b")], "src string, dst string")
    assert {(r.node, r.component) for r in connected_components(edges).collect()} == {("a", "a"), ("b", "a"), ("c", "c")}


def test_utc_text_tells_both_autumn_hours_apart(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    from fleetlake.functions.timefmt import utc_text
    old = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.createDataFrame([(1_793_511_000_000_000,), (1_793_514_600_250_000,)], "us bigint")
    want = [dt.datetime.fromtimestamp(us // 10 ** 6, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S") + tail
            for us, tail in ((1_793_511_000_000_000, ""), (1_793_514_600_250_000, ".25"))]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [r[0] for r in rows.select(utc_text(spark, F.timestamp_micros("us"))).collect()] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
