"""Sessions, streaks and gaps: expected-result SQL, plus forced splitting of one driver over many tasks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import sequences as seq
from fleetlake.plans import event_reports as jobs
from tests.helpers import assert_same_rows

CASES = [
    ("event_gap_stats", jobs.EVENT_GAP_STATS_SQL),
    ("incident_streaks", jobs.INCIDENT_STREAKS_SQL),
    ("driver_event_sessions", jobs.DRIVER_EVENT_SESSIONS_SQL),
    ("truck_handoffs", jobs.TRUCK_HANDOFFS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, sql)


def _brute_sessions(rows, gap):
    out = []
    by = {}
    for k, t in rows:
        by.setdefault(k, []).append(t)
    for k, ts in by.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > gap:
                out.append((k, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((k, start, prev, n))
    return sorted(out)


def test_hot_driver_split_over_many_tasks(spark):
    # Made-up events: driver 1 holds most rows, with gaps around the session limit.
    rnd = random.Random(3)
    base = dt.datetime(2026, 1, 5)
    rows, t = [], base
    for i in range(3000):
        t += dt.timedelta(seconds=rnd.choice([60, 600, 1800, 1801, 5000]))
        rows.append((1, t))
    for i in range(200):
        rows.append((rnd.randint(2, 6), base + dt.timedelta(minutes=rnd.randint(0, 20000))))
    rows.append((2, rows[-1][1]))  # an exact repeat of one instant
    df = spark.createDataFrame(rows, "driverId long, eventTime timestamp")
    # Many small range partitions force sessions to straddle task boundaries.
    got = seq.sessionize(df, "driverId", F.col("eventTime")).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        got37 = seq.sessionize(df, "driverId", F.col("eventTime")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = _brute_sessions(rows, 1800)
    def norm(rs):
        return sorted((r[0], r[1], r[2], r[3]) for r in rs)

    assert norm(got) == want
    assert norm(got37) == want


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_many_range_partitions_same_answer(spark, sf001, name, sql):
    spark.conf.set("spark.sql.shuffle.partitions", "41")
    try:
        assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, sql)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_streak_fold_matches_a_sequential_fold(spark):
    # Made-up pieces of one driver: (part, n, prefix, suffix, best).
    import itertools
    flags_by_part = [[1, 1], [1, 1, 1], [0, 1], [1], [1, 1, 0, 1, 1], [1, 1], [0], [1]]
    rows = []
    for part, flags in enumerate(flags_by_part):
        n = len(flags)
        prefix = next((i for i, f in enumerate(flags) if not f), n)
        suffix = next((i for i, f in enumerate(reversed(flags)) if not f), n)
        best = max((len(list(g)) for f, g in itertools.groupby(flags) if f), default=0)
        rows.append((1, part, n, prefix, suffix, best))
    pieces = spark.createDataFrame(rows, seq.STREAK_PIECE_SCHEMA)
    got = seq.fold_streak_pieces(pieces).collect()[0]
    all_flags = [f for flags in flags_by_part for f in flags]
    want = max(len(list(g)) for f, g in itertools.groupby(all_flags) if f)
    assert (got.events, got.longest_streak) == (len(all_flags), want)


def test_piece_functions_carry_keys_across_small_batches():
    import numpy as np
    import pandas as pd
    # Made-up sorted rows of one range partition, cut into batches of seven.
    rnd = random.Random(1)
    k = np.sort(np.array([rnd.choice([1, 2, 2, 3, 3, 3, 7]) for _ in range(60)]))
    t = np.concatenate([np.sort([rnd.randint(0, 1000) for _ in range(int((k == v).sum()))]) for v in np.unique(k)])
    d = np.array([rnd.choice([10, 11]) for _ in range(60)])
    pdf = pd.DataFrame({"k": k, "t": t, "d": d, "__part": 0})
    batches = [pdf.iloc[i:i + 7] for i in range(0, 60, 7)]
    gaps = pd.concat(list(seq._gap_pieces(iter(batches))))
    hand = pd.concat(list(seq._handoff_pieces(iter(batches))))
    for v in np.unique(k):
        tv, dv = t[k == v], d[k == v]
        g = gaps[gaps.k == v]
        h = hand[hand.k == v]
        assert len(g) == 1 and len(h) == 1
        g, h = g.iloc[0], h.iloc[0]
        assert (g.n, g["first"], g["last"]) == (len(tv), tv[0], tv[-1])
        if len(tv) > 1:
            assert (g.min_gap, g.max_gap) == (np.diff(tv).min(), np.diff(tv).max())
        assert (h.n, h.changes) == (len(dv), int((dv[1:] != dv[:-1]).sum()))


def test_streak_and_session_pieces_across_small_batches():
    import itertools

    import numpy as np
    import pandas as pd
    # Made-up sorted rows of one range partition, cut into batches of five.
    rnd = random.Random(4)
    k = np.sort(np.array([rnd.choice([1, 1, 2, 5, 5, 5, 9]) for _ in range(70)]))
    t = np.concatenate([np.sort([rnd.randint(0, 60) * 600_000_000 for _ in range(int((k == v).sum()))])
                        for v in np.unique(k)])
    bad = np.array([rnd.random() < 0.6 for _ in range(70)])
    pdf = pd.DataFrame({"k": k, "t": t, "bad": bad, "__part": 3})
    batches = [pdf.iloc[i:i + 5] for i in range(0, 70, 5)]
    streaks = pd.concat(list(seq._streak_pieces(iter(batches))))
    gap = 1800 * 1_000_000
    sessions = pd.concat(list(seq._session_pieces(gap)(iter(batches))))
    for v in np.unique(k):
        fv, tv = bad[k == v], t[k == v]
        s = streaks[streaks.k == v]
        assert len(s) == 1
        s = s.iloc[0]
        runs = [len(list(g)) for f, g in itertools.groupby(fv) if f]
        lead = next((i for i, f in enumerate(fv) if not f), len(fv))
        trail = next((i for i, f in enumerate(fv[::-1]) if not f), len(fv))
        assert (s.n, s.prefix, s.suffix, s.best) == (len(fv), lead, trail, max(runs, default=0))
        want, start, prev, n = [], tv[0], tv[0], 1
        for x in tv[1:]:
            if x - prev > gap:
                want.append((start, prev, n))
                start, n = x, 0
            prev, n = x, n + 1
        want.append((start, prev, n))
        got = sessions[sessions.k == v]
        assert [tuple(r) for r in got[["start", "end", "n"]].itertuples(index=False)] == want
        assert list(got.is_first) == [True] + [False] * (len(want) - 1)
        assert list(got.is_last) == [False] * (len(want) - 1) + [True]
