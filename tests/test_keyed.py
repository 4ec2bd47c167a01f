"""Keyed event table: expected-result SQL at scale, hand-made cases and a dict-model property."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlake.operators import keyed
from fleetlake.operators.keyed import EVENT_MAPPING, ColumnSpec, KeyedTable, TableMapping
from fleetlake.plans import keyed_jobs as jobs
from fleetlake.sources import fs
from tests.helpers import assert_same_rows

CASES = [
    ("keyed_column_mapping", jobs.KEYED_COLUMN_MAPPING_SQL),
    ("keyed_load", jobs.KEYED_LOAD_SQL),
    ("keyed_upsert", jobs.KEYED_UPSERT_SQL),
    ("keyed_scan", jobs.KEYED_SCAN_SQL),
    ("keyed_lookup", jobs.KEYED_LOOKUP_SQL),
    ("keyed_prefix_lookup", jobs.KEYED_PREFIX_LOOKUP_SQL),
    ("keyed_update", jobs.KEYED_UPDATE_SQL),
    ("keyed_state_as_of_batch", jobs.KEYED_STATE_AS_OF_BATCH_SQL),
    ("keyed_batch_diff", jobs.KEYED_BATCH_DIFF_SQL),
    ("keyed_compaction", jobs.KEYED_COMPACTION_SQL),
    ("route_corrections_apply", jobs.ROUTE_CORRECTIONS_APPLY_SQL),
    ("keyed_table_retention", jobs.KEYED_TABLE_RETENTION_SQL),
    ("incremental_driver_report", jobs.INCREMENTAL_DRIVER_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, sql)


EVENT_DDL = ("eventId bigint, driverId bigint, driverName string, eventTime timestamp, eventType string, "
             "latitudeColumn double, longitudeColumn double, routeId bigint, routeName string, truckId bigint")


def _events(spark, rows):
    import datetime as dt
    parsed = [(r[0], r[1], r[2], dt.datetime.fromisoformat(r[3]) if r[3] else None, *r[4:]) for r in rows]
    return spark.createDataFrame(parsed, EVENT_DDL)


# Made-up event batches for the tests: names, places and times are invented.
BASE = [
    (1, 52, "Ana Ruiz", "2024-03-11 06:41:09.218", "Overspeed", 37.25, -121.5, 7, "Mill Road to East Quay", 14),
    (2, 52, "Ana Ruiz", "2024-03-11 06:52:00.500", "Hard Brake", 36.5, -120.75, 7, "MILL ROAD TO EAST QUAY", 14),
    (3, 7, "Kim Osei", "2024-03-11 07:10:00.000", "Normal", 34.0, -118.25, 8, "Fresno to Reno", 21),
]
EXTRA = [
    (3, 7, None, "2024-03-11 07:10:00.000", "Overspeed", 34.0, -118.25, 8, "Fresno to Reno", 21),
    (4, 100, "Noor Haddad", "2016-09-24 10:15:30.120", "Normal", 32.75, -117.125, 9, None, 5),
]


def test_hand_made_job(spark, tmp_dir):
    table = KeyedTable(spark, f"{tmp_dir}/t").create()
    table.write_batch(jobs.keyed_rows(_events(spark, BASE)))
    table.write_batch(jobs.keyed_rows(_events(spark, EXTRA)))
    # A lookup by driver, event and time without the truck is a key prefix plus column tests.
    hit = table.lookup(driverId=52, eventId=1, eventTime="2024-03-11 06:41:09.218")
    assert [r.rowkeyid for r in hit.collect()] == ["52|14|1|2024-03-11 06:41:09.218"]
    jobs.rename_driver_route(table, 52, "Mill Road to East Quay", "Harbour Depot to North Yard")
    state = {r.rowkeyid: r for r in table.scan().collect()}
    assert set(state) == {"52|14|1|2024-03-11 06:41:09.218", "52|14|2|2024-03-11 06:52:00.5",
                          "7|21|3|2024-03-11 07:10:00", "100|5|4|2016-09-24 10:15:30.12"}
    assert state["52|14|1|2024-03-11 06:41:09.218"].routeName == "Harbour Depot to North Yard"
    assert state["52|14|2|2024-03-11 06:52:00.5"].routeName == "Harbour Depot to North Yard"
    assert state["7|21|3|2024-03-11 07:10:00"].driverName == "Kim Osei"
    assert state["7|21|3|2024-03-11 07:10:00"].eventType == "Overspeed"
    assert state["100|5|4|2016-09-24 10:15:30.12"].routeName is None
    assert [r.driverId for r in table.lookup(driverId=7).collect()] == [7]


def test_quarantine_and_idempotence(spark, tmp_dir):
    conflicting = BASE + [(1, 52, "Ana Ruiz", "2024-03-11 06:41:09.218", "Normal", 37.25, -121.5, 7, "x", 14),
                          BASE[1], (9, None, "No Driver", "2016-09-23 05:00:00", "Normal", 1.0, 1.0, 1, "y", 3)]
    table = KeyedTable(spark, f"{tmp_dir}/q").create()
    b = table.write_batch(jobs.keyed_rows(_events(spark, conflicting)))
    keys = {r.rowkeyid for r in table.scan().collect()}
    assert keys == {"52|14|2|2024-03-11 06:52:00.5", "7|21|3|2024-03-11 07:10:00"}
    reasons = sorted(r.reason for r in table.quarantined(b).collect())
    assert reasons == ["conflicting_rows", "conflicting_rows", "null_key"]
    before = sorted(table.scan().collect())
    table.write_batch(jobs.keyed_rows(_events(spark, BASE[1:])))
    assert sorted(table.scan().collect()) == before


def test_mapping_rejects_shared_stored_names():
    with pytest.raises(ValueError):
        TableMapping("k", (ColumnSpec("latitudeColumn", "cf1", "lat", "double"),
                           ColumnSpec("longitudeColumn", "cf1", "lat", "double")))
    again = TableMapping.from_json(EVENT_MAPPING.to_json())
    assert again == EVENT_MAPPING


def test_key_part_with_separator_raises(spark):
    from fleetlake.functions.columns import composite_key
    df = spark.createDataFrame([("a|b", 1)], "p string, q int")
    with pytest.raises(Exception):
        df.select(composite_key([F.col("p"), F.col("q")], text_parts=[True, False])).collect()
    assert df.select(composite_key([F.col("q"), F.lit(None).cast("string")])).first()[0] is None


def test_update_cannot_assign_key_parts(spark, tmp_dir):
    table = KeyedTable(spark, f"{tmp_dir}/u").create()
    with pytest.raises(ValueError):
        table.update(F.lit(True), {"driverId": F.lit(1)})


def test_lookup_pushes_key_filter_to_scan(spark, sf001, tmp_dir):
    table = jobs.load_batches(spark, sf001, f"{tmp_dir}/p")
    plan = table.lookup(driverId=7)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(rowkeyid,7|),LessThan(rowkeyid,7})" in plan.replace(" ", "")
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.tuples(st.integers(1, 4), st.one_of(st.none(), st.sampled_from("abc"))),
                         min_size=0, max_size=6), min_size=1, max_size=3))
def test_upserts_equal_dict_model(spark, tmp_path_factory, batches):
    mapping = TableMapping("k", (ColumnSpec("v", "f", "v", "string"),))
    table = KeyedTable(spark, str(tmp_path_factory.mktemp("prop")), mapping, key_parts=("k",)).create()
    model: dict[str, str | None] = {}
    for rows in batches:
        df = spark.createDataFrame([(str(k), v) for k, v in rows], "k string, v string")
        table.write_batch(df)
        per_key: dict[str, set] = {}
        for k, v in rows:
            per_key.setdefault(str(k), set()).add(v)
        for k, vs in per_key.items():
            if len(vs) > 1:
                continue
            (v,) = vs
            if k not in model:
                model[k] = v
            elif v is not None:
                model[k] = v
    assert {r.k: r.v for r in table.scan().collect()} == model


def test_compacted_table_answers_like_the_original(spark, sf001, tmp_dir):
    table = jobs.load_batches(spark, sf001, f"{tmp_dir}/orig")
    compact = table.compact(f"{tmp_dir}/compact")
    assert compact.batches() == [1]
    for parts in ({"driverId": 7}, {"driverId": 7, "truckId": 13}):
        a, b = table.lookup(**parts), compact.lookup(**parts)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    extra = jobs.keyed_rows(spark.read.parquet(f"{sf001}/truck_events_extra.parquet")) \
        .withColumn("eventType", F.lit("later"))
    table.write_batch(extra)
    compact.write_batch(extra)
    a, b = table.scan(), compact.scan()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_order_by_picks_the_last_row_of_a_repeated_key(spark, tmp_dir):
    from fleetlake.functions.columns import replace_value
    rows = BASE + [(1, 52, "Ana Ruiz", "2024-03-11 06:41:09.218", "Normal", 37.25, -121.5, 7, "later", 14)]
    df = jobs.keyed_rows(_events(spark, rows))
    table = KeyedTable(spark, f"{tmp_dir}/o").create()
    table.write_batch(df, order_by=[F.col("routeName") == "later"])
    state = {r.rowkeyid: r for r in table.scan().collect()}
    assert len(state) == 3 and state["52|14|1|2024-03-11 06:41:09.218"].routeName == "later"
    routes = _events(spark, BASE).select(
        replace_value(F.col("routeName"), "mill road to east quay", "X").alias("kept"),
        replace_value(F.col("routeName"), "mill road to east quay", "X", keep_unmatched=False).alias("literal"))
    assert [tuple(r) for r in routes.collect()] == [("X", "X"), ("X", "X"), ("Fresno to Reno", None)]


def test_clean_batch_has_an_empty_quarantine(spark, tmp_dir):
    table = KeyedTable(spark, f"{tmp_dir}/clean").create()
    b = table.write_batch(jobs.keyed_rows(_events(spark, BASE)))
    assert table.quarantined(b).count() == 0 and table.quarantined().count() == 0


def test_regions_divide_the_keys_in_order(spark, sf001, tmp_dir):
    table = jobs.load_batches(spark, sf001, f"{tmp_dir}/r").compact(f"{tmp_dir}/ordered", regions=16)
    keys = sorted((r.rowkeyid for r in table.scan().collect()), key=str.encode)
    regions = table.regions().collect()
    assert [r.region for r in regions] == list(range(16))
    at = 0
    for r in regions:
        inside = keys[at:at + r.n_rows]
        assert (r.first_key, r.last_key) == (inside[0], inside[-1])
        assert len(keys) / 32 <= r.n_rows <= len(keys) / 8
        at += r.n_rows
    assert at == len(keys)


def test_lookups_open_only_files_that_can_hold_the_key(spark, sf001, tmp_dir):
    table = jobs.load_batches(spark, sf001, f"{tmp_dir}/l")
    ordered = table.compact(f"{tmp_dir}/ordered", regions=16)
    for row in table.scan().orderBy(F.rand(1)).limit(3).collect():
        parts = {p: row[p] for p in ("driverId", "truckId", "eventId", "eventTime")}
        hit = ordered.lookup(**parts)
        assert len(hit.inputFiles()) == 1 and hit.collect() == table.lookup(**parts).collect() == [row]
    assert 1 <= len(ordered.lookup(driverId=7).inputFiles()) < 16
    assert ordered.lookup(driverId=7, truckId=1, eventId=1, eventTime="never").count() == 0
    assert ordered.lookup(driverId="~").count() == 0


def test_dropping_old_batches_keeps_later_states(spark, tmp_dir):
    table = KeyedTable(spark, f"{tmp_dir}/k").create()
    for rows in (BASE, EXTRA):
        table.write_batch(jobs.keyed_rows(_events(spark, rows)))
    jobs.rename_driver_route(table, 52, "Mill Road to East Quay", "Harbour Depot to North Yard")
    before = {batch: sorted(table.scan(as_of=batch).collect()) for batch in (2, 3)}
    assert table.keep_from(2) == [] and table.keep_from(2) == []
    assert table.batches() == [2, 3] and {b: sorted(table.scan(as_of=b).collect()) for b in (2, 3)} == before
    assert not [e for e in fs.list_dir(spark, table.path) if e.name in ("batch_id=1", "batch_id=2")]
    with pytest.raises(ValueError):
        table.scan(as_of=1)
    # Another run's files are named, not removed, and are no longer read.
    other = KeyedTable(spark, table.path)
    left = other.keep_from(3)
    assert len(left) == 2 and all(fs.exists(spark, folder) for folder in left)
    assert other.batches() == [3] and sorted(other.scan().collect()) == before[3]
    assert other.write_batch(jobs.keyed_rows(_events(spark, BASE))) == 4 and other.batches() == [3, 4]
    assert other.scan().count() == len(before[3])


@pytest.mark.parametrize("keep_from,merges", [(1, 3), (2, 2), (3, 2)])
def test_retention_merges_a_state_once(spark, tmp_dir, monkeypatch, keep_from, merges):
    # Made-up rows: a repeated one, two that disagree, one without a driver and one without a route.
    base = BASE + [BASE[1], (5, 8, "Lee Park", "2024-03-12 08:00:00", "Normal", 1.0, 1.0, 1, "x", 3),
                   (5, 8, "Lee Park", "2024-03-12 08:00:00", "Normal", 1.0, 1.0, 1, "y", 3),
                   (6, None, "No Driver", "2024-03-12 08:00:00", "Normal", 1.0, 1.0, 1, "x", 3)]
    _events(spark, base).write.parquet(f"{tmp_dir}/truck_events.parquet")
    _events(spark, EXTRA).write.parquet(f"{tmp_dir}/truck_events_extra.parquet")
    (spark.sql("SELECT 1L AS correction_id, ' mill road to east quay' AS old_name, 'Mill Road' AS new_name, now() AS issued_at")
     .write.parquet(f"{tmp_dir}/route_corrections.parquet"))
    made, merge = [], KeyedTable._merge
    monkeypatch.setattr(KeyedTable, "_merge", lambda *args: made.append(1) or merge(*args))
    got = {}
    for r in jobs.keyed_table_retention(spark, tmp_dir, keep_from).collect():
        got.setdefault(r.as_of_batch, {})[r.eventId] = (r.driverName, r.eventType, r.routeName)
    assert len(made) == merges
    first = {1: ("Ana Ruiz", "Overspeed", BASE[0][8]), 2: ("Ana Ruiz", "Hard Brake", BASE[1][8]), 3: ("Kim Osei", "Normal", BASE[2][8])}
    second = {**first, 3: ("Kim Osei", "Overspeed", BASE[2][8]), 4: ("Noor Haddad", "Normal", None)}
    third = {**second, 1: ("Ana Ruiz", "Overspeed", "Mill Road"), 2: ("Ana Ruiz", "Hard Brake", "Mill Road")}
    assert got == {n: state for n, state in ((1, first), (2, second), (3, third)) if n >= keep_from}


def test_a_write_takes_its_rows_from_their_source_once(spark, tmp_dir):
    # Made-up rows: a repeated one, a key whose rows disagree, two without a key, and empty cells.
    rows = [("a", "x"), ("a", "x"), ("b", "x"), ("b", None), ("c", None), ("d", ""), (None, "y"), (None, None)]
    taken = spark.sparkContext.accumulator(0)
    seen = F.udf(lambda key: taken.add(1) or key, "string")
    table = KeyedTable(spark, f"{tmp_dir}/o", TableMapping("k", (ColumnSpec("v", "f", "v", "string"),)), key_parts=("k",)).create()
    batch = table.write_batch(spark.createDataFrame(rows, "k string, v string").withColumn("k", seen("k")))
    assert taken.value == len(rows)
    assert sorted((r.k, r.v) for r in table.scan().collect() if r.v is not None) == [("a", "x"), ("d", "")]
    assert table.scan().where("k = 'c' AND v IS NULL").count() == 1 and table.scan().count() == 3
    assert sorted((r.reason, r.k or "", r.f__v or "") for r in table.quarantined(batch).collect()) == [
        ("conflicting_rows", "b", ""), ("conflicting_rows", "b", "x"), ("null_key", "", ""), ("null_key", "", "y")]


def test_crowded_keys_are_reduced_before_rows_are_ranged(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(keyed, "CROWDED", 2)
    # Made-up rows: one key of equal copies, one whose copies disagree, one of two copies, one alone.
    rows = [("a", "x")] * 5 + [("b", "x")] * 3 + [("b", None), ("c", None), ("c", None), ("d", "y"), (None, "z")]
    mapping = TableMapping("k", (ColumnSpec("v", "f", "v", "string"),))
    table = KeyedTable(spark, f"{tmp_dir}/c", mapping, key_parts=("k",)).create()
    batch = table.write_batch(spark.createDataFrame(rows, "k string, v string"))
    assert {r.k: r.v for r in table.scan().collect()} == {"a": "x", "c": None, "d": "y"}
    assert sorted((r.reason, r.k) for r in table.quarantined(batch).collect() if r.k) == [("conflicting_rows", "b")] * 4
    assert table.quarantined(batch).where("k IS NULL").count() == 1


def test_a_scan_shuffles_the_first_batch_once(spark, sf001, tmp_dir):
    table = jobs.load_batches(spark, sf001, f"{tmp_dir}/s")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if later batches were large
    try:
        state = table.scan()
        state.collect()
        plan = state._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # All batches are brought together at once.
    assert sum("- Exchange " in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize("rewrite", [lambda table, path: table.compact(path), lambda table, path: table.compact(path, 3),
                                     lambda table, path: table.keep_from(2)], ids=["compact", "regions", "keep_from"])
def test_rewriting_a_table_shuffles_whole_rows_once(spark, tmp_dir, monkeypatch, rewrite):
    table = KeyedTable(spark, f"{tmp_dir}/w").create()
    for rows in (BASE, EXTRA):
        table.write_batch(jobs.keyed_rows(_events(spark, rows)))
    before = sorted(table.scan().collect())
    plans = []
    write = KeyedTable._write_stored

    def watched(self, stored, path, *args, placed=False, **kwargs):
        plans.append((placed, stored._jdf.queryExecution().executedPlan().toString().count("Exchange ")))
        write(self, stored, path, *args, placed=placed, **kwargs)

    monkeypatch.setattr(KeyedTable, "_write_stored", watched)
    rewritten = rewrite(table, f"{tmp_dir}/one")
    assert plans == [(True, 1)]
    assert sorted((rewritten or table).scan().collect()) == before
