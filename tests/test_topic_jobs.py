"""Jobs that bring the topic together with batches and corrections, against plain Python versions."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlake.operators.events import overspeed_speeds, version_differences
from fleetlake.operators.keyed import KeyedTable
from fleetlake.plans import stream_jobs as jobs
from fleetlake.sources import tables
from fleetlake.sources.topic import read_topic_files
from fleetlake.streaming import events as sev
from fleetlake.streaming.sinks import finish
from tests import topic_model as ref
from tests.helpers import assert_same_rows, rows_of


def _key(event):
    """The row key, or None where a part is missing."""
    if None in (event["driverId"], event["truckId"], event["eventTime"]):
        return None
    t = event["eventTime"]
    text = t.strftime("%Y-%m-%d %H:%M:%S") + (("." + f"{t.microsecond:06d}".rstrip("0")) if t.microsecond else "")
    return f"{event['driverId']}|{event['truckId']}|{event['eventId']}|{text}"


def _fold(name):
    return name.strip(" \t\r\n\v\f").lower()


def _corrected_model(folder):
    received = {}
    for e in sorted(ref.valid_events(folder), key=lambda e: (e["msg_time"], e["part"], e["pos"])):
        if (key := _key(e)) is not None:
            received[key] = e["routeName"] if e["routeName"] is not None else received.get(key)
    latest = {}
    for c in sorted(pq.read_table(f"{folder}/route_corrections.parquet").to_pylist(), key=lambda c: (c["issued_at"], c["correction_id"])):
        latest[_fold(c["old_name"])] = (c["new_name"], c["correction_id"])
    return {(key, *latest.get(_fold(name) if name is not None else None, (name, None))) for key, name in received.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_corrected_routes(spark, request, which):
    folder = request.getfixturevalue(which)
    want = _corrected_model(folder)
    assert any(correction is not None for _, _, correction in want)
    got = rows_of(jobs.stream_route_corrections(spark, folder))
    assert len(got) == len(want) and set(got) == want


def test_corrections_may_come_first_last_or_after_a_restart(spark, sf0001, tmp_dir):
    want = _corrected_model(sf0001)
    for order in ("mcmc", "cmcm"):
        landing, work = f"{tmp_dir}/{order}/landing", f"{tmp_dir}/{order}/work"
        os.makedirs(landing)
        halves = {}
        for kind, name, by in (("m", "event_messages", "msg_time"), ("c", "route_corrections", "issued_at")):
            table = pq.read_table(f"{sf0001}/{name}.parquet").sort_by(by)
            middle = table.num_rows // 2
            halves[kind] = [(name, table.slice(middle)), (name, table.slice(0, middle))]
        for turn, kind in enumerate(order):
            name, part = halves[kind].pop()
            pq.write_table(part, f"{landing}/{name}-{turn}.parquet")
            # Every turn is a restart on the same checkpoint.
            issued = tables.stream(spark, landing, tables.CORRECTIONS, tables.CORRECTION_SCHEMA)
            finish(jobs.correct_topic_routes(spark, read_topic_files(spark, landing), issued, work))
        state = jobs.corrected_routes(spark, work).scan()
        got = {(r.rowkeyid, r.routeName, r.correction_id if r.corrected else None) for r in state.collect()}
        assert got == want


def _archived_model(folder):
    """Stored keys of the archive, where undecodable bytes have become U+FFFD."""
    versions = defaultdict(set)
    for r in ref.records(folder):
        text = None if r["value"] is None else r["value"].decode("utf-8", "replace")
        reason, fields = ref.parse(None if text is None else text.encode())
        if reason is None and (key := _key(fields)) is not None:
            versions[key].add(tuple(fields[c] for c in tables.EVENT_COLUMNS))
    return {key for key, seen in versions.items() if len(seen) == 1}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_archive_load(spark, request, which):
    folder = request.getfixturevalue(which)
    got = [r.rowkeyid for r in jobs.archive_keyed_load(spark, folder).select("rowkeyid").collect()]
    assert len(got) == len(set(got)) and set(got) == _archived_model(folder)


def test_loading_an_archive_twice_changes_nothing(spark, sf0001, tmp_dir):
    jobs.archive_keyed_load(spark, sf0001, work=tmp_dir)
    table = KeyedTable(spark, f"{tmp_dir}/table")
    before = sorted(table.scan().collect())
    assert before and table.batches() == [1]
    # The same lines in other files and another order.
    jobs.read_archive(spark, f"{tmp_dir}/archive").orderBy(F.rand(1)).repartition(5).write.json(f"{tmp_dir}/again")
    assert jobs.load_archive(spark, f"{tmp_dir}/again", table, f"{tmp_dir}/quarantine") is None
    assert table.batches() == [1] and sorted(table.scan().collect()) == before
    reasons = {r.reason for r in spark.read.parquet(f"{tmp_dir}/quarantine").select("reason").collect()}
    assert "null_value" in reasons and "not_utf8" not in reasons


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reconciliation(spark, request, which):
    folder = request.getfixturevalue(which)
    sides = defaultdict(lambda: (set(), set()))
    for row in pq.read_table(f"{folder}/truck_events.parquet").to_pylist():
        if row["eventTime"] is not None:
            t = row["eventTime"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            row["eventTime"] = t.replace(microsecond=t.microsecond // 1000 * 1000)
        sides[row["eventId"]][0].add(tuple(row[c] if row[c] != "" else None for c in tables.EVENT_COLUMNS))
    for e in ref.valid_events(folder):
        sides[e["eventId"]][1].add(tuple(e[c] for c in tables.EVENT_COLUMNS))
    want = {(i, "missing_in_topic" if not t else "missing_in_batch" if not b else "differs", len(b), len(t))
            for i, (b, t) in sides.items() if b != t}
    got = rows_of(jobs.batch_topic_reconciliation(spark, folder))
    assert len(got) == len(want) and set(got) == want
    assert want


def test_reconciliation_names_the_side_that_lacks_an_event(spark):
    event = lambda i, kind, ms=0: (i, 1, "", dt.datetime(2026, 1, 5, 0, 0, 0, ms), kind, 0.0, None, 3, "A to B", 4)
    batch = spark.createDataFrame([event(1, "Normal"), event(1, "Normal"), event(2, "Normal"), event(3, "", 500)], tables.EVENT_SCHEMA)
    topic = spark.createDataFrame([event(1, "Normal"), event(1, "normal"), event(3, None), event(3, None), event(4, "Normal")], tables.EVENT_SCHEMA)
    got = set(rows_of(version_differences(batch, topic)))
    assert got == {(1, "differs", 1, 2), (2, "missing_in_topic", 1, 0), (4, "missing_in_batch", 0, 1)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_overspeed_evidence(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(jobs.overspeed_evidence(spark, folder), folder, jobs.OVERSPEED_EVIDENCE_SQL)


@pytest.mark.parametrize("stretch", [1, 10, 1000])
def test_speeds_do_not_depend_on_the_stretches(spark, stretch):
    at = lambda s: dt.datetime(2026, 1, 5) + dt.timedelta(seconds=s)
    beats = [(1, 3, 50.0), (1, 20, 60.0), (1, 45, 70.0), (2, 5, 80.0)]
    events = [(i, truck, s) for i, (truck, s) in enumerate([(1, 1), (1, 3), (1, 19), (1, 20), (1, 44), (1, 300), (2, 4), (2, 5), (3, 9)])]
    heartbeats = spark.createDataFrame([(t, at(s), v) for t, s, v in beats], "truckId bigint, heartbeat_time timestamp, speed_kmh double")
    rows = spark.createDataFrame([(i, t, at(s), " overSPEED ") for i, t, s in events] + [(0, 1, at(1), "Overspeed"), (9, 1, at(50), "Normal")],
                                 "eventId bigint, truckId bigint, eventTime timestamp, eventType string")
    got = {r.eventId: r.speed_kmh for r in overspeed_speeds(rows, heartbeats, stretch).collect()}
    assert got == {i: max(((s, v) for truck, s, v in beats if truck == t and s <= e), default=(0, None))[1] for i, t, e in events}


def test_heartbeats_of_one_time_count_once(spark):
    record = lambda value, pos, topic="fleet-heartbeats": (topic, 0, pos, None, value, dt.datetime(2026, 1, 5), 0)
    rows = [record(b"5;1000;speed=7.5", 1), record(b"5;1000;speed=8", 2), record(b"5;1000;speed=9", 3, "fleet-driver-events"),
            record(b"5;x;speed=9", 4), record(None, 5), record(b"\xff5;1000;speed=9", 6), record(b"5;99999999999999999999;speed=1", 7),
            record(b"5;9223372036854775807;speed=1", 8), record(b"5;1000;speed=9\n", 9)]
    from fleetlake.sources.topic import ENVELOPE_SCHEMA
    got = sev.heartbeats(spark.createDataFrame(rows, ENVELOPE_SCHEMA)).collect()
    assert [(r.truckId, r.speed_kmh) for r in got] == [(5, 8.0)]


def _utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t is not None else None


def _arrival(e):
    return e["msg_time"], e["part"], e["pos"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_truck_status(spark, request, which):
    folder = request.getfixturevalue(which)
    positions, speeds = {}, {}
    for e in ref.valid_events(folder):
        lat, lon = e["latitudeColumn"], e["longitudeColumn"]
        if None in (e["truckId"], e["eventTime"], lat, lon) or not (-90 <= lat <= 90 and -180 <= lon <= 180) or lat == lon == 0:
            continue
        positions[e["truckId"]] = max(positions.get(e["truckId"], ((dt.datetime.min,), None)),
                                      ((e["eventTime"], *_arrival(e)), (e["eventTime"], lat, lon, e["driverId"])), key=lambda p: p[0])
    for r in ref.records(folder, "fleet-heartbeats"):
        found = re.fullmatch(rb"([+-]?\d+);([+-]?\d+);speed=([+-]?(?:\d+\.?\d*|\.\d+))", r["value"] or b"")
        if found:
            truck, time = int(found[1]), dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(found[2]))
            speeds[truck] = max(speeds.get(truck, ((dt.datetime.min,), None)), ((time, *_arrival(r)), (time, float(found[3]))), key=lambda p: p[0])
    want = {(t, *positions.get(t, (0, (None,) * 4))[1], *speeds.get(t, (0, (None,) * 2))[1]) for t in positions.keys() | speeds.keys()}
    got = rows_of(jobs.truck_live_status(spark, folder))
    assert len(got) == len(want) and set(got) == {tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in want}


def _reviews(folder):
    return [{**r, "reviewed_at": _utc(r["reviewed_at"])} for r in pq.read_table(f"{folder}/safety_reviews.parquet").to_pylist()]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_alerts(spark, request, which):
    folder = request.getfixturevalue(which)
    verdicts = defaultdict(list)
    for r in _reviews(folder):
        if r["verdict"] is not None:
            verdicts[r["driverId"]].append((r["reviewed_at"], r["review_id"], r["verdict"]))
    want = {}
    for e in sorted(ref.valid_events(folder), key=_arrival):
        if (e["eventType"] or "").strip(" ").lower() in ref.DANGEROUS:
            inforce = max((v for v in verdicts[e["driverId"]] if v[0] <= e["msg_time"]), default=None)
            if inforce and inforce[2] == "unsafe":
                want.setdefault((e["driverId"], e["eventId"]), (e["eventTime"], e["eventType"], e["msg_time"], inforce[1]))
    got = rows_of(jobs.unsafe_driver_alerts(spark, folder))
    assert want and len(got) == len(want) and set(got) == {(*k, *v) for k, v in want.items()}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_review_features(spark, request, which):
    folder = request.getfixturevalue(which)
    events, sheets, reviews = defaultdict(list), defaultdict(set), _reviews(folder)
    for e in ref.valid_events(folder):
        events[e["driverId"]].append(e)
    for row in pq.read_table(f"{folder}/driver_timesheets.parquet").to_pylist():
        sheets[row["driverId"]].add((_utc(row["submitted_at"]), row["week"], row["hours_logged"], row["miles_logged"]))
    want = set()
    for r in reviews:
        if r["verdict"] is None:
            continue
        seen = [e for e in events[r["driverId"]] if e["msg_time"] < r["reviewed_at"]]
        known = [s for s in sheets[r["driverId"]] if s[0] < r["reviewed_at"]]
        hours = [s[2] for s in known if s[2] is not None and 0 <= s[2] <= 168]
        miles = [s[3] for s in known if s[3] is not None and 0 <= s[3] <= 10_000]
        want.add((r["review_id"], r["driverId"], r["reviewed_at"], r["verdict"], len({e["eventId"] for e in seen}),
                  len({e["eventId"] for e in seen if (e["eventType"] or "").strip(" ").lower() in ref.DANGEROUS}),
                  sum(hours) if hours else None, sum(miles) if miles else None,
                  sum(p["driverId"] == r["driverId"] and p["reviewed_at"] < r["reviewed_at"] and p["verdict"] == "unsafe" for p in reviews)))
    got = rows_of(jobs.review_history_features(spark, folder))
    assert len(got) == len(want) and set(got) == want


def test_status_and_alerts_do_not_depend_on_batches(spark, sf0001, tmp_dir):
    table = pq.read_table(f"{sf0001}/event_messages.parquet").sort_by([("msg_time", "descending")])
    third = table.num_rows // 3 + 1
    os.makedirs(f"{tmp_dir}/landing")
    pq.write_table(pq.read_table(f"{sf0001}/safety_reviews.parquet"), f"{tmp_dir}/landing/safety_reviews.parquet")
    for part in range(3):
        # Every part is a restart, with the latest records first.
        pq.write_table(table.slice(part * third, third), f"{tmp_dir}/landing/event_messages-{part}.parquet")
        got = [rows_of(job(spark, f"{tmp_dir}/landing", work=f"{tmp_dir}/{job.__name__}")) for job in (jobs.truck_live_status, jobs.unsafe_driver_alerts)]
    assert [set(rows) for rows in got] == [set(rows_of(job(spark, sf0001))) for job in (jobs.truck_live_status, jobs.unsafe_driver_alerts)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_published_events_come_back(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(jobs.event_topic_publish(spark, folder), folder, jobs.EVENT_TOPIC_PUBLISH_SQL)


def test_payloads_carry_any_text_and_number(spark):
    # Made-up events with texts and numbers that are awkward in CSV lines.
    numbers = [0.0, -0.5, 1e-7, -1.234e-5, 1.5e10, 123456789.125, 1.7976931348623157e308, 5e-324, 1e7, None]
    texts = ['a,b', '"', ' "x" ', "back\\slash", "é 漢", " ", "", None, "#x", "'"]
    rows = [(i, None, t, dt.datetime(1969, 12, 31, 23, 59, 59, 999_999), t, n, n, None, t, -1) for i, (n, t) in enumerate(zip(numbers, texts))]
    lost = [(90, 1, "a\nb", None, None, 0.0, 0.0, 1, None, 1), (91, 1, None, None, "x\r", 0.0, 0.0, 1, None, 1),
            (92, 1, None, None, None, float("nan"), 0.0, 1, None, 1), (93, 1, None, None, None, 0.0, float("-inf"), 1, None, 1)]
    sent, unsent = jobs.event_messages(spark.createDataFrame(rows + lost, tables.EVENT_SCHEMA))
    assert {r.eventId for r in unsent.collect()} == {90, 91, 92, 93}
    got = {r.eventId: r for r in sev.parsed(sent).collect()}
    for i, _, text, _, _, number, *_ in rows:
        r = got[i]
        assert r.reason is None and r.driverName == r.eventType == r.routeName == (text or None)
        assert r.latitudeColumn == r.longitudeColumn == number and r.truckId == -1
        assert r.eventTime == dt.datetime(1969, 12, 31, 23, 59, 59, 999_000)
