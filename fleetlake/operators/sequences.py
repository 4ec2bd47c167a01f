"""Per-driver scans over events in time order: sessions, streaks and gaps.

A window partitioned by driver would put every event of a driver in one
task, and one driver may hold a large share of all events.  Instead the
rows are range-partitioned on (driver, time, ...): Spark samples the data
and cuts it into ranges of similar size, so a busy driver's events are split
over many tasks, each holding a contiguous stretch in time order.  Each task
summarises its stretch per driver with vectorised pandas code, and the small
per-task summaries (at most a few per driver and task) are stitched
together afterwards.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import canonical_event_type

MICROS_PER_SECOND = 1_000_000

# The pandas functions below run in executor Python workers.  Shipping this
# module by value lets them run where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ranged(df: DataFrame, key: str, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted by (key, *order), tagged with their partition index.

    Range partitions are numbered in key order, so the index orders the
    stretches of one key.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(n, key, *order)
            .sortWithinPartitions(key, *order)
            .withColumn("__part", F.spark_partition_id()))


def _tiebreak(columns: Sequence[str]) -> Column:
    """A hash of the whole row, appended to the range key so that even many
    events of one driver at the same instant can be split over tasks."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in columns]).alias("tb")


def _key_runs(k: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of runs of equal keys in a sorted array."""
    starts = np.flatnonzero(np.r_[True, k[1:] != k[:-1]])
    ends = np.r_[starts[1:], len(k)]
    return starts, ends


# -- gaps -----------------------------------------------------------------------

GAP_PIECE_SCHEMA = "k long, part int, n long, first long, last long, min_gap long, max_gap long"


def _combine_gaps(a: dict, b: dict) -> dict:
    gap = b["first"] - a["last"]
    mins = [x for x in (a["min_gap"], b["min_gap"], gap) if x is not None]
    maxs = [x for x in (a["max_gap"], b["max_gap"], gap) if x is not None]
    return {"k": a["k"], "part": a["part"], "n": a["n"] + b["n"], "first": a["first"], "last": b["last"],
            "min_gap": min(mins), "max_gap": max(maxs)}


def _per_run_extremes(k: np.ndarray, v: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest of ``v[i]`` over positions i whose row and next row share a key,
    per run of equal keys (vectorised; runs without such a pair get the fill values)."""
    lengths = np.diff(np.r_[starts, len(k)])
    run_of = np.repeat(np.arange(len(starts)), lengths)[:-1]
    same = k[1:] == k[:-1]
    lo = np.full(len(starts), np.iinfo(np.int64).max, dtype=np.int64)
    hi = np.full(len(starts), np.iinfo(np.int64).min, dtype=np.int64)
    np.minimum.at(lo, run_of[same], v[same])
    np.maximum.at(hi, run_of[same], v[same])
    return lo, hi


def _stitch_batch(frame: pd.DataFrame, carry: dict | None, combine) -> tuple[pd.DataFrame, dict | None]:
    """Join the summary carried from the previous batch to this batch's per-key
    summaries (sorted by key); returns the finished rows and the new carry,
    the batch's last key, which may continue in the next batch."""
    if carry is not None:
        first = frame.iloc[0].to_dict()
        if carry["k"] == first["k"]:
            merged = combine(carry, first)
            frame = pd.concat([pd.DataFrame([merged], columns=frame.columns), frame.iloc[1:]], ignore_index=True)
        else:
            frame = pd.concat([pd.DataFrame([carry], columns=frame.columns), frame], ignore_index=True)
    return frame.iloc[:-1], frame.iloc[-1].to_dict()


def _gap_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    carry = None
    for pdf in batches:
        if pdf.empty:
            continue
        k = pdf["k"].to_numpy()
        t = pdf["t"].to_numpy()
        starts, ends = _key_runs(k)
        lo, hi = _per_run_extremes(k, np.diff(t), starts)
        has = (ends - starts) > 1
        frame = pd.DataFrame({"k": k[starts], "part": int(pdf["__part"].iloc[0]), "n": ends - starts,
                              "first": t[starts], "last": t[ends - 1],
                              "min_gap": np.where(has, lo, None), "max_gap": np.where(has, hi, None)},
                             columns=GAP_PIECE_SCHEMA_COLUMNS)
        done, carry = _stitch_batch(frame, carry, _combine_gaps)
        if len(done):
            yield done
    if carry is not None:
        yield pd.DataFrame([carry], columns=GAP_PIECE_SCHEMA_COLUMNS)


GAP_PIECE_SCHEMA_COLUMNS = ["k", "part", "n", "first", "last", "min_gap", "max_gap"]


def gap_stats(events: DataFrame) -> DataFrame:
    """Per driver with two or more events: the shortest, longest and mean gap in seconds."""
    rows = (events.distinct()
            .where(F.col("driverId").isNotNull() & F.col("eventTime").isNotNull())
            .select(F.col("driverId").alias("k"), F.unix_micros("eventTime").alias("t"),
                    _tiebreak(events.columns)))
    pieces = ranged(rows, "k", ["t", "tb"]).mapInPandas(_gap_pieces, GAP_PIECE_SCHEMA)
    w = Window.partitionBy("k").orderBy("part")
    stitched = pieces.withColumn("__edge", F.col("first") - F.lag("last").over(w))
    return (stitched.groupBy("k")
            .agg(F.sum("n").alias("events"),
                 F.least(F.min("min_gap"), F.min("__edge")).alias("__min"),
                 F.greatest(F.max("max_gap"), F.max("__edge")).alias("__max"),
                 F.min("first").alias("__first"), F.max("last").alias("__last"))
            .where(F.col("events") >= 2)
            .select(F.col("k").alias("driverId"), F.col("events").cast("bigint").alias("events"),
                    (F.col("__min") / MICROS_PER_SECOND).alias("min_gap_seconds"),
                    (F.col("__max") / MICROS_PER_SECOND).alias("max_gap_seconds"),
                    ((F.col("__last") - F.col("__first")) / MICROS_PER_SECOND / (F.col("events") - 1))
                    .alias("mean_gap_seconds")))


# -- streaks --------------------------------------------------------------------

STREAK_PIECE_SCHEMA = "k long, part int, n long, prefix long, suffix long, best long"
STREAK_COLUMNS = ["k", "part", "n", "prefix", "suffix", "best"]


def _combine_streaks(a: dict, b: dict) -> dict:
    return {"k": a["k"], "part": a["part"], "n": a["n"] + b["n"],
            "prefix": a["prefix"] if a["prefix"] < a["n"] else a["n"] + b["prefix"],
            "suffix": b["suffix"] if b["suffix"] < b["n"] else b["n"] + a["suffix"],
            "best": max(a["best"], b["best"], a["suffix"] + b["prefix"])}


def _runs_summary(flags: np.ndarray) -> tuple[int, int, int]:
    """Leading run, trailing run and longest run of True in a boolean array."""
    n = len(flags)
    if n == 0:
        return 0, 0, 0
    false_at = np.flatnonzero(~flags)
    if false_at.size == 0:
        return n, n, n
    prefix = int(false_at[0])
    suffix = int(n - 1 - false_at[-1])
    bounds = np.r_[-1, false_at, n]
    best = int((np.diff(bounds) - 1).max())
    return prefix, suffix, best


def _streak_summary(k: np.ndarray, flags: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Per run of equal keys: leading, trailing and longest run of True flags (vectorised)."""
    n = len(k)
    seg_new = np.r_[True, (flags[1:] != flags[:-1]) | (k[1:] != k[:-1])]
    seg_starts = np.flatnonzero(seg_new)
    seg_ends = np.r_[seg_starts[1:], n]
    seg_len = seg_ends - seg_starts
    seg_true = flags[seg_starts]
    run_of_seg = np.searchsorted(starts, seg_starts, side="right") - 1
    best = np.zeros(len(starts), dtype=np.int64)
    np.maximum.at(best, run_of_seg[seg_true], seg_len[seg_true])
    prefix = np.zeros(len(starts), dtype=np.int64)
    at_start = seg_true & (seg_starts == starts[run_of_seg])
    prefix[run_of_seg[at_start]] = seg_len[at_start]
    suffix = np.zeros(len(starts), dtype=np.int64)
    at_end = seg_true & (seg_ends == ends[run_of_seg])
    suffix[run_of_seg[at_end]] = seg_len[at_end]
    return prefix, suffix, best


def _streak_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    carry = None
    for pdf in batches:
        if pdf.empty:
            continue
        k = pdf["k"].to_numpy()
        flags = pdf["bad"].to_numpy(dtype=bool)
        starts, ends = _key_runs(k)
        prefix, suffix, best = _streak_summary(k, flags, starts, ends)
        frame = pd.DataFrame({"k": k[starts], "part": int(pdf["__part"].iloc[0]), "n": ends - starts,
                              "prefix": prefix, "suffix": suffix, "best": best}, columns=STREAK_COLUMNS)
        done, carry = _stitch_batch(frame, carry, _combine_streaks)
        if len(done):
            yield done
    if carry is not None:
        yield pd.DataFrame([carry], columns=STREAK_COLUMNS)


def fold_streak_pieces(pieces: DataFrame) -> DataFrame:
    """Combine per-stretch run summaries into each driver's longest run.

    A run crossing stretch boundaries is the run carried out of the previous
    stretch plus the leading run of the next.  The carried run is the
    trailing run of the last stretch that is not entirely dangerous, plus the
    lengths of the wholly dangerous stretches after it; window functions
    over the (few) stretches of each driver compute it without Python.
    """
    w = Window.partitionBy("k").orderBy("part")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full = F.col("prefix") == F.col("n")
    grouped = pieces.withColumn("__g", F.sum(F.when(full, 0).otherwise(1)).over(upto))
    in_group = Window.partitionBy("k", "__g").orderBy("part").rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)
    carried = grouped.withColumn(
        "__carry",
        F.when(~full, F.col("suffix")).otherwise(
            F.coalesce(F.first(F.when(~full, F.col("suffix")), ignorenulls=True).over(in_group), F.lit(0))
            + F.sum(F.when(full, F.col("n")).otherwise(0)).over(in_group)))
    crossing = F.lag("__carry").over(w) + F.col("prefix")
    return (carried.withColumn("__cross", crossing)
            .groupBy("k")
            .agg(F.sum("n").alias("events"),
                 F.max(F.greatest(F.col("best"), F.coalesce(F.col("__cross"), F.lit(0)))).alias("longest_streak"))
            .select(F.col("k").alias("driverId"), F.col("events").cast("bigint").alias("events"),
                    F.col("longest_streak").cast("bigint").alias("longest_streak")))


def incident_streaks(events: DataFrame) -> DataFrame:
    """Per driver: its events (recognised types, copies once) and the longest run of
    consecutive dangerous events ordered by time, then id, then type."""
    t = canonical_event_type(F.col("eventType"))
    rows = (events.distinct()
            .where(F.col("driverId").isNotNull() & F.col("eventTime").isNotNull() & t.isNotNull())
            .select(F.col("driverId").alias("k"), F.unix_micros("eventTime").alias("t"),
                    F.col("eventId").alias("i"), F.col("eventType").alias("ty"),
                    (t != F.lit("Normal")).alias("bad")))
    pieces = ranged(rows, "k", ["t", "i", "ty"]).mapInPandas(_streak_pieces, STREAK_PIECE_SCHEMA)
    return fold_streak_pieces(pieces)


# -- sessions -------------------------------------------------------------------

SESSION_PIECE_SCHEMA = "k long, part int, start long, end long, n long, is_first boolean, is_last boolean"
SESSION_COLUMNS = ["k", "part", "start", "end", "n", "is_first", "is_last"]


def _join_open_session(carry: dict, head: dict, gap_us: int) -> list[dict]:
    """The open session of the previous batch followed by this batch's first session."""
    if carry["k"] != head["k"]:
        return [carry, head]
    if head["start"] - carry["end"] <= gap_us:
        return [dict(head, start=carry["start"], n=carry["n"] + head["n"], is_first=carry["is_first"])]
    return [dict(carry, is_last=False), dict(head, is_first=False)]


def _session_pieces(gap_us: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None  # the open session, a dict of SESSION_COLUMNS
        for pdf in batches:
            if pdf.empty:
                continue
            k = pdf["k"].to_numpy()
            t = pdf["t"].to_numpy()
            new = np.r_[True, (k[1:] != k[:-1]) | (np.diff(t) > gap_us)]
            starts = np.flatnonzero(new)
            ends = np.r_[starts[1:], len(k)]
            sk = k[starts]
            frame = pd.DataFrame({"k": sk, "part": int(pdf["__part"].iloc[0]), "start": t[starts],
                                  "end": t[ends - 1], "n": ends - starts,
                                  "is_first": np.r_[True, sk[1:] != sk[:-1]],
                                  "is_last": np.r_[sk[1:] != sk[:-1], True]}, columns=SESSION_COLUMNS)
            if carry is not None:
                joined = _join_open_session(carry, frame.iloc[0].to_dict(), gap_us)
                frame = pd.concat([pd.DataFrame(joined, columns=SESSION_COLUMNS), frame.iloc[1:]],
                                  ignore_index=True)
            carry = frame.iloc[-1].to_dict()
            if len(frame) > 1:
                yield frame.iloc[:-1]
        if carry is not None:
            yield pd.DataFrame([carry], columns=SESSION_COLUMNS)
    return run


def sessionize(rows: DataFrame, key: str, time: Column, gap_seconds: int = 30 * 60) -> DataFrame:
    """Split each key's events into sessions that end when the next event is more
    than ``gap_seconds`` later.  Returns key, session_start, session_end, n_events.

    Sessions inside one task's stretch are final; the first and last session
    of each stretch are merged with their neighbours in a small second step.
    """
    gap_us = gap_seconds * MICROS_PER_SECOND
    base = rows.select(F.col(key).alias("k"), F.unix_micros(time).alias("t"), _tiebreak(rows.columns))
    pieces = ranged(base, "k", ["t", "tb"]).mapInPandas(_session_pieces(gap_us), SESSION_PIECE_SCHEMA)
    # Sessions inside a stretch are final; each keeps its own group.  The
    # first and last session of every stretch (a few per driver and task) are
    # windowed per driver and merged across stretches where the gap allows.
    # One pass over the pieces, one shuffle keyed by driver and group.
    edge = F.col("is_first") | F.col("is_last")
    grouped = pieces.withColumn("__g", F.when(edge, F.lit(-1)).otherwise(F.col("part")))
    w = Window.partitionBy("k", "__g").orderBy("start", "part")
    new_session = F.coalesce(F.col("start") - F.lag("end").over(w) > gap_us, F.lit(True))
    numbered = grouped.withColumn(
        "__sid",
        F.when(edge, F.sum(new_session.cast("long")).over(w.rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)))
         .otherwise(F.col("start")))
    return (numbered.groupBy("k", "__g", "__sid")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n"))
            .select(F.col("k").alias(key),
                    F.timestamp_micros("start").alias("session_start"),
                    F.timestamp_micros("end").alias("session_end"),
                    F.col("n").cast("bigint").alias("n_events")))


def event_sessions(events: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """Sessions of each driver's distinct events."""
    rows = (events.distinct()
            .where(F.col("driverId").isNotNull() & F.col("eventTime").isNotNull()))
    return sessionize(rows, "driverId", F.col("eventTime"), gap_seconds)


# -- driver changes -------------------------------------------------------------

HANDOFF_PIECE_SCHEMA = "k long, part int, n long, first_d long, last_d long, changes long"
HANDOFF_COLUMNS = ["k", "part", "n", "first_d", "last_d", "changes"]


def _combine_handoffs(a: dict, b: dict) -> dict:
    return {"k": a["k"], "part": a["part"], "n": a["n"] + b["n"], "first_d": a["first_d"],
            "last_d": b["last_d"], "changes": a["changes"] + b["changes"] + int(a["last_d"] != b["first_d"])}


def _handoff_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    carry = None
    for pdf in batches:
        if pdf.empty:
            continue
        k = pdf["k"].to_numpy()
        d = pdf["d"].to_numpy()
        starts, ends = _key_runs(k)
        run_of = np.repeat(np.arange(len(starts)), ends - starts)[:-1]
        same = k[1:] == k[:-1]
        changes = np.zeros(len(starts), dtype=np.int64)
        np.add.at(changes, run_of[same], (d[1:] != d[:-1])[same].astype(np.int64))
        frame = pd.DataFrame({"k": k[starts], "part": int(pdf["__part"].iloc[0]), "n": ends - starts,
                              "first_d": d[starts], "last_d": d[ends - 1], "changes": changes},
                             columns=HANDOFF_COLUMNS)
        done, carry = _stitch_batch(frame, carry, _combine_handoffs)
        if len(done):
            yield done
    if carry is not None:
        yield pd.DataFrame([carry], columns=HANDOFF_COLUMNS)


def truck_handoffs(events: DataFrame) -> DataFrame:
    """Per truck, over its distinct events with a driver and a time, in order of
    time, then event id, then driver: events, distinct drivers, and handoffs,
    the number of consecutive events whose drivers differ."""
    rows = (events.distinct()
            .where(F.col("truckId").isNotNull() & F.col("driverId").isNotNull() & F.col("eventTime").isNotNull())
            .select(F.col("truckId").alias("k"), F.unix_micros("eventTime").alias("t"),
                    F.col("eventId").alias("i"), F.col("driverId").alias("d"), _tiebreak(events.columns)))
    pieces = ranged(rows, "k", ["t", "i", "d", "tb"]).mapInPandas(_handoff_pieces, HANDOFF_PIECE_SCHEMA)
    w = Window.partitionBy("k").orderBy("part")
    stitched = (pieces.withColumn("__edge", (F.lag("last_d").over(w) != F.col("first_d")).cast("long"))
                .groupBy("k")
                .agg(F.sum("n").alias("events"),
                     (F.sum("changes") + F.coalesce(F.sum("__edge"), F.lit(0))).alias("handoffs")))
    drivers = rows.groupBy("k").agg(F.countDistinct("d").alias("drivers"))
    return (stitched.join(drivers, "k")
            .select(F.col("k").alias("truckId"), F.col("events").cast("bigint").alias("events"),
                    "drivers", F.col("handoffs").cast("bigint").alias("handoffs")))
