"""Stream jobs checked against a brute-force model of the topic, and against batching changes."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlake.functions.payload import parse_event_payload
from fleetlake.plans import stream_jobs as jobs
from fleetlake.sources.topic import read_topic_files
from tests import topic_model as ref
from tests.helpers import assert_same_rows, rows_of


def _decode(v):
    return None if v is None else v.decode("utf-8", "replace")


@pytest.fixture(scope="module")
def model(sf001):
    return {"records": ref.records(sf001), "valid": ref.valid_events(sf001)}


def test_subscribe_and_audit_match_sql(spark, sf001):
    assert_same_rows(jobs.topic_subscribe(spark, sf001), sf001, jobs.TOPIC_SUBSCRIBE_SQL)
    assert_same_rows(jobs.topic_offset_audit(spark, sf001), sf001, jobs.TOPIC_OFFSET_AUDIT_SQL)


def test_dedup_matches_sql(spark, sf001):
    assert_same_rows(jobs.stream_dedup_messages(spark, sf001), sf001, jobs.STREAM_DEDUP_MESSAGES_SQL)


def test_decode_and_json_archive(spark, sf001, model, tmp_dir):
    want = Counter(_decode(r["value"]) for r in model["records"])
    assert Counter(r.value for r in jobs.stream_decode_value(spark, sf001).collect()) == want
    assert Counter(r.value for r in jobs.stream_json_sink(spark, sf001).collect()) == want
    work = f"{tmp_dir}/archive"
    got = jobs.topic_archive_job(spark, sf001, work=work)
    assert Counter(r.value for r in got.collect()) == want
    lines = [json.loads(line) for name in sorted(os.listdir(f"{work}/archive")) if name.endswith(".json")
             for line in open(f"{work}/archive/{name}", encoding="utf-8")]
    assert sum(1 for x in lines if x == {}) == sum(1 for r in model["records"] if r["value"] is None)


def test_archive_by_day(spark, sf001, model):
    got = Counter(tuple(r) for r in rows_of(jobs.stream_archive_by_day(spark, sf001)))
    want = Counter((r["msg_time"].date(), r["part"], r["pos"], _decode(r["value"])) for r in model["records"])
    assert got == want


def test_parse_payload(spark, sf001, model):
    got = {(r.part, r.pos): r.asDict() for r in jobs.stream_parse_payload(spark, sf001).collect()}
    want = {(e["part"], e["pos"]): e for e in model["valid"]}
    assert set(got) == set(want)
    for k, e in want.items():
        g = got[k]
        for name, v in e.items():
            assert g[name] == v, (k, name, g[name], v)


def test_error_counts(spark, sf001, model):
    want = Counter(ref.parse(r["value"])[0] for r in model["records"])
    del want[None]
    got = {r.reason: r.n for r in jobs.stream_payload_error_counts(spark, sf001).collect()}
    assert got == dict(want)


def test_late_and_windowed_and_driver_counts(spark, sf001, model):
    valid = model["valid"]
    late = {(e["part"], e["pos"]): math.floor((e["msg_time"] - e["eventTime"]).total_seconds())
            for e in valid if e["eventTime"] is not None and not ref.on_time(e)}
    got_late = {(r.part, r.pos): r.lateness_seconds for r in jobs.stream_late_events(spark, sf001).collect()}
    assert got_late == late

    counts = Counter()
    for e in valid:
        t = ref.CANON.get((e["eventType"] or "").strip(" ").lower()) if e["eventType"] is not None else None
        if ref.on_time(e) and t:
            counts[(e["eventTime"].replace(minute=0, second=0, microsecond=0), t)] += 1
    got = {(r.window_start, r.eventType): r.n for r in jobs.stream_windowed_type_counts(spark, sf001).collect()}
    assert got == dict(counts)

    per_driver = {}
    for e in valid:
        if e["driverId"] is None:
            continue
        ev, bad = per_driver.get(e["driverId"], (0, 0))
        per_driver[e["driverId"]] = (ev + 1, bad + ((e["eventType"] or "").strip(" ").lower() in ref.DANGEROUS))
    got = {r.driverId: (r.events, r.dangerous) for r in jobs.stream_driver_counts(spark, sf001).collect()}
    assert got == per_driver


def test_approx_drivers_per_hour(spark, sf001, model):
    exact = {}
    for e in model["valid"]:
        if ref.on_time(e) and e["driverId"] is not None:
            exact.setdefault(e["eventTime"].replace(minute=0, second=0, microsecond=0), set()).add(e["driverId"])
    got = {r.window_start: r.drivers for r in jobs.stream_approx_distinct_drivers_per_hour(spark, sf001).collect()}
    assert set(got) == set(exact)
    for w, ds in exact.items():
        n = len(ds)
        assert abs(got[w] - n) <= (2 if n < 20 else 0.1 * n)


def test_sessions_from_stream(spark, sf001, model):
    by = {}
    for e in model["valid"]:
        if ref.on_time(e) and e["driverId"] is not None:
            by.setdefault(e["driverId"], set()).add((e["eventTime"], e["eventId"]))
    want = []
    for d, evs in by.items():
        ts = sorted(t for t, _ in evs)
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > 1800:
                want.append((d, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.append((d, start, prev, n))
    got = sorted(tuple(r) for r in rows_of(jobs.stream_session_windows(spark, sf001)))
    assert got == sorted(want)


def _split_topic(folder: str, out: str, pieces: int) -> None:
    table = pq.read_table(f"{folder}/event_messages.parquet")
    table = table.sort_by([("msg_time", "ascending"), ("part", "ascending"), ("pos", "ascending")])
    n = table.num_rows
    os.makedirs(out, exist_ok=True)
    for i in range(pieces):
        pq.write_table(table.slice(i * n // pieces, (i + 1) * n // pieces - i * n // pieces),
                       f"{out}/event_messages-{i:03d}.parquet")


def test_keyed_upsert_independent_of_batching(spark, sf001, tmp_dir):
    one = jobs.stream_keyed_upsert(spark, sf001, work=f"{tmp_dir}/one")
    landing = f"{tmp_dir}/landing"
    # Split the same records into files delivered one per micro-batch, newest first.
    _split_topic(sf001, landing, 5)
    for i, name in enumerate(sorted(os.listdir(landing), reverse=True)):
        os.utime(f"{landing}/{name}", (1_000_000 + i, 1_000_000 + i))
    table = jobs.stream_keyed_table(spark, f"{tmp_dir}/many/table")
    source = read_topic_files(spark, landing, max_files_per_trigger=1)
    from fleetlake.streaming.sinks import finish
    finish(jobs.upsert_topic(spark, source, table, f"{tmp_dir}/many/q", f"{tmp_dir}/many/ck"))
    assert len(table.batches()) == 5
    many = table.scan()
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    # Each key's cells come from the last record (by msg_time, part, pos) carrying them.
    valid = [e for e in ref.valid_events(sf001)
             if e["driverId"] is not None and e["truckId"] is not None and e["eventTime"] is not None]
    valid.sort(key=lambda e: (e["msg_time"], e["part"], e["pos"]))
    state = {}
    for e in valid:
        t = e["eventTime"]
        text = t.strftime("%Y-%m-%d %H:%M:%S") + (("." + f"{t.microsecond:06d}".rstrip("0")) if t.microsecond else "")
        key = f"{e['driverId']}|{e['truckId']}|{e['eventId']}|{text}"
        cur = state.setdefault(key, {})
        for name in ("driverName", "eventType", "routeName", "latitudeColumn", "routeId"):
            if e[name] is not None:
                cur[name] = e[name]
    got = {r.rowkeyid: r for r in one.collect()}
    assert set(got) == set(state)
    for key, cells in state.items():
        for name in ("driverName", "eventType", "routeName", "latitudeColumn", "routeId"):
            assert getattr(got[key], name) == cells.get(name), (key, name)


def test_latest_start_skips_stored_records(spark, sf001, tmp_dir):
    landing = f"{tmp_dir}/landing"
    _split_topic(sf001, landing, 2)
    held_back = sorted(os.listdir(landing))[1]
    os.replace(f"{landing}/{held_back}", f"{tmp_dir}/{held_back}")
    run = lambda: jobs.topic_subscribe(spark, landing, starting="latest", work=f"{tmp_dir}/latest").count()
    assert run() == 0
    start = {r.part: r.pos for r in spark.read.parquet(f"{tmp_dir}/latest/start").collect()}
    os.replace(f"{tmp_dir}/{held_back}", f"{landing}/{held_back}")
    later = [r for r in spark.read.parquet(f"{landing}/{held_back}").where("topic = 'fleet-driver-events'").collect()
             if r.pos > start.get(r.part, -1)]
    assert run() == len(later) > 0
    assert run() == len(later)


def test_archive_hand_made_payloads(spark, tmp_dir):
    # Made-up topic records covering each payload shape the archive must keep.
    payloads = [b"a,b", b'{"k":1}', None, b"", b"\xffA"]
    base = dt.datetime(2026, 1, 5)
    table = pa.table({
        "topic": ["fleet-driver-events"] * 5, "part": pa.array([0] * 5, pa.int32()),
        "pos": pa.array(range(5), pa.int64()), "key": pa.array([b"7"] * 5, pa.binary()),
        "value": pa.array(payloads, pa.binary()),
        "msg_time": pa.array([base] * 5, pa.timestamp("us", tz="UTC")),
        "msg_time_type": pa.array([0] * 5, pa.int32())})
    landing = f"{tmp_dir}/topic"
    os.makedirs(landing)
    pq.write_table(table, f"{landing}/event_messages.parquet")
    work = f"{tmp_dir}/work"
    got = sorted((r.value is None, r.value or "") for r in jobs.topic_archive_job(spark, landing, work=work).collect())
    assert got == sorted([(False, "a,b"), (False, '{"k":1}'), (True, ""), (False, ""), (False, "�A")])
    lines = sorted(line.strip() for name in os.listdir(f"{work}/archive") if name.endswith(".json")
                   for line in open(f"{work}/archive/{name}", encoding="utf-8"))
    assert lines == sorted(['{"value":"a,b"}', '{"value":"{\\"k\\":1}"}', "{}", '{"value":""}', '{"value":"�A"}'])
    # One more record, then a restart on the same checkpoint: six lines in all.
    more = table.slice(0, 1).set_column(2, "pos", pa.array([5], pa.int64()))
    pq.write_table(more, f"{landing}/event_messages-2.parquet")
    assert jobs.topic_archive_job(spark, landing, work=work).count() == 6
    checked = parse_event_payload(spark.createDataFrame([(p,) for p in payloads], "value binary"))
    reasons = {None if r.value is None else bytes(r.value): r.reason for r in checked.collect()}
    assert reasons[None] == "null_value" and reasons[b""] == "empty"
    assert reasons[b"\xffA"] == "not_utf8" and reasons[b"a,b"] == "field_count"


def test_aggregates_independent_of_batching(spark, sf001, tmp_dir):
    """Delivered file by file, newest first, every answer equals that of one micro-batch."""
    landing = f"{tmp_dir}/landing"
    _split_topic(sf001, landing, 6)
    for i, name in enumerate(sorted(os.listdir(landing))):
        os.utime(f"{landing}/{name}", (1_000_000 - i, 1_000_000 - i))
    real = jobs.read_topic_files
    for job in (jobs.stream_session_windows, jobs.stream_windowed_type_counts, jobs.stream_driver_counts,
                jobs.stream_approx_distinct_drivers_per_hour):
        one = job(spark, sf001)
        try:
            jobs.read_topic_files = lambda *a, **k: real(*a, **{**k, "max_files_per_trigger": 1})
            many = job(spark, landing)
        finally:
            jobs.read_topic_files = real
        assert many.exceptAll(one).count() == 0 and one.exceptAll(many).count() == 0, job.__name__


def test_repeated_micro_batch_is_stored_once(spark, tmp_dir):
    from fleetlake.streaming.sinks import epoch_writer, read_epochs
    write = epoch_writer(f"{tmp_dir}/t")
    for _ in range(2):
        write(spark.range(5), 0)
    assert read_epochs(spark, f"{tmp_dir}/t", "id bigint").count() == 5


def test_line_with_too_many_fields_is_rejected(spark):
    # Made-up payloads: one of 25,001 empty fields, one valid but for a line break at its end.
    rows = spark.createDataFrame([(b"," * 25_000,), (b"1,2,,,,,,,,3\n",), (b"1,2,,,,,,,,3",)], "value binary")
    assert [r.reason for r in parse_event_payload(rows).collect()] == ["field_count", "field_count", None]


def test_parse_and_quarantine_on_odd_rows(spark, odd, tmp_dir):
    records = ref.records(odd)
    valid = {(e["part"], e["pos"]) for e in ref.valid_events(odd)}
    work = f"{tmp_dir}/parse"
    got = {(r.part, r.pos) for r in jobs.stream_parse_payload(spark, odd, work=work).collect()}
    assert got == valid
    rejected = {(r.part, r.pos): r.reason for r in jobs.read_quarantine(spark, work).collect()}
    want = {(r["part"], r["pos"]): ref.parse(r["value"])[0] for r in records}
    assert rejected == {k: v for k, v in want.items() if v is not None}


def test_kafka_options():
    from fleetlake.sources.topic import topic_options
    opts = topic_options("broker:9092", "fleet-driver-events", "latest", True, 100000, 64)
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "fleet-driver-events",
                    "startingOffsets": "latest", "failOnDataLoss": "true",
                    "maxOffsetsPerTrigger": "100000", "minPartitions": "64"}


def test_compacting_a_stream_fed_table_keeps_its_answers(spark, sf001, tmp_dir):
    table = jobs.stream_keyed_table(spark, f"{tmp_dir}/t")
    source = read_topic_files(spark, sf001)
    from fleetlake.streaming.sinks import finish
    finish(jobs.upsert_topic(spark, source, table, f"{tmp_dir}/q", f"{tmp_dir}/ck"))
    compact = table.compact(f"{tmp_dir}/c")
    assert compact.batches() == [1]
    a, b = table.scan(), compact.scan()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    stored = spark.read.parquet(compact.batch_path(1)).count()
    assert stored < spark.read.parquet(table.batch_path(1)).count()
    # A late write whose records carry old broker times must not override newer cells.
    from fleetlake.operators.events import with_row_key
    from fleetlake.streaming import events as sev
    old = with_row_key(sev.valid_events(spark.read.parquet(f"{sf001}/event_messages.parquet"))
                       .where("driverId IS NOT NULL AND truckId IS NOT NULL AND eventTime IS NOT NULL")
                       .withColumn("msg_time", F.col("msg_time") - F.expr("INTERVAL 3650 DAYS"))
                       .withColumn("eventType", F.lit("stale")))
    empty_before = {r.rowkeyid for r in table.scan().where("eventType IS NULL").collect()}
    table.write_batch(old)
    compact.write_batch(old)
    a, b = table.scan(), compact.scan()
    # Old records only fill cells that held no value.
    assert {r.rowkeyid for r in a.where("eventType = 'stale'").collect()} <= empty_before
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_compacted_epoch_table_reads_the_same(spark, sf001, tmp_dir):
    from fleetlake.streaming.sinks import compact_epochs, read_epochs, to_epoch_table
    from fleetlake.streaming import events as sev
    landing = f"{tmp_dir}/landing"
    _split_topic(sf001, landing, 4)
    for i, name in enumerate(sorted(os.listdir(landing))):
        os.utime(f"{landing}/{name}", (1_000_000 + i, 1_000_000 + i))
    schema = "driverId bigint, events bigint, dangerous bigint"

    from fleetlake.streaming.sinks import finish
    feed = read_topic_files(spark, landing, max_files_per_trigger=1)
    finish(to_epoch_table(feed, f"{tmp_dir}/counts", f"{tmp_dir}/ck", lambda r: sev.driver_counts(sev.valid_events(r))))
    total = lambda rows: sev.summed(rows, ["driverId"], ["events", "dangerous"])
    before = total(read_epochs(spark, f"{tmp_dir}/counts", schema))
    through = compact_epochs(spark, f"{tmp_dir}/counts", schema, total)
    assert through == 3
    after = total(read_epochs(spark, f"{tmp_dir}/counts", schema))
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    assert jobs.stream_driver_counts(spark, sf001).exceptAll(after).count() == 0


def test_compacted_dedup_copies_keep_the_earliest(spark, sf001, tmp_dir):
    from fleetlake.streaming import events as sev
    from fleetlake.streaming.sinks import compact_epochs, read_epochs
    schema = "msg_time timestamp, part int, pos bigint, key binary, value binary"
    before = jobs.stream_dedup_messages(spark, sf001, work=f"{tmp_dir}/w")
    through = compact_epochs(spark, f"{tmp_dir}/w/copies", schema, sev.earliest_copies)
    assert through is not None
    after = sev.earliest_copies(read_epochs(spark, f"{tmp_dir}/w/copies", schema)).select("part", "pos", "key", "value")
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
