"""A brute-force Python model of the topic payload rules, used as the expected answer."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

import pyarrow.parquet as pq

DANGEROUS = {"overspeed", "lane departure", "hard brake", "unsafe following distance", "unsafe tail distance"}
CANON = {t.lower(): t for t in ["Normal", "Overspeed", "Lane Departure", "Hard Brake",
                                "Unsafe following distance", "Unsafe tail distance"]}
INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)")
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}")


def records(folder: str, topic: str = "fleet-driver-events") -> list[dict]:
    rows = pq.read_table(f"{folder}/event_messages.parquet").to_pylist()
    out = []
    for r in rows:
        if r["topic"] != topic:
            continue
        r["msg_time"] = r["msg_time"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.append(r)
    return out


def _int(x):
    if x is None:
        return True, None
    if INT.fullmatch(x) and -2**63 <= int(x) < 2**63:
        return True, int(x)
    return False, None


def parse(value: bytes | None):
    """(reason, fields) with fields a dict of the ten typed values when valid."""
    if value is None:
        return "null_value", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    if len(value) == 0:
        return "empty", None
    rows = list(csv.reader(io.StringIO(text)))
    if len(rows) != 1 or len(rows[0]) != 10 or "\n" in text or "\r" in text:
        return "field_count", None
    f = [x if x != "" else None for x in rows[0]]
    ok = True
    ok_id, event_id = _int(f[0])
    ok &= ok_id and event_id is not None
    vals = {}
    for i, name in ((1, "driverId"), (7, "routeId"), (9, "truckId")):
        good, v = _int(f[i])
        ok &= good
        vals[name] = v
    for i, name in ((5, "latitudeColumn"), (6, "longitudeColumn")):
        if f[i] is None:
            vals[name] = None
        elif DEC.fullmatch(f[i]):
            vals[name] = float(f[i])
        else:
            ok = False
    if f[3] is None:
        vals["eventTime"] = None
    elif TIME.fullmatch(f[3]):
        try:
            vals["eventTime"] = dt.datetime.strptime(f[3], "%Y-%m-%d %H:%M:%S.%f")
        except ValueError:
            ok = False
    else:
        ok = False
    if not ok:
        return "bad_field", None
    vals.update(eventId=event_id, driverName=f[2], eventType=f[4], routeName=f[8])
    return None, vals


def valid_events(folder: str) -> list[dict]:
    out = []
    for r in records(folder):
        reason, vals = parse(r["value"])
        if reason is None:
            out.append({"part": r["part"], "pos": r["pos"], "msg_time": r["msg_time"], **vals})
    return out


def on_time(e: dict) -> bool:
    return e["eventTime"] is not None and e["msg_time"] <= e["eventTime"] + dt.timedelta(hours=2)
