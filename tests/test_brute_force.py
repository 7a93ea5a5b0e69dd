"""Both detection rules against a direct Python reading of them, on random small inputs."""

from __future__ import annotations

import random
from collections import Counter

from celltrace import schemas
from celltrace.operators.upsert import upsert
from celltrace.plans import detection

ACT, DEACT = schemas.ACTIVATE, schemas.DEACTIVATE
KINDS = [ACT, DEACT, "request", "L_BEARER_ACTIVATE"]
SUBS = ["+01", "+02", "01", None]


def random_inputs(seed):
    rnd = random.Random(seed)
    calls, events = [], []
    for cid in range(40):
        start = rnd.choice([None] + list(range(0, 60)))
        end = rnd.choice([None] + list(range(0, 80)))
        row = (cid, start, None, None, None, end, "BYE", "NORMAL", rnd.choice(SUBS), rnd.choice(SUBS),
               "SUCCESS", rnd.choice(["MO", "MT", None, "mt"]), "2025-01-01", rnd.choice([1, 1, 1, 2]))
        calls.extend([row] * rnd.choice([1, 1, 2]))
    for _ in range(300):
        row = (rnd.choice(KINDS), rnd.choice(SUBS), 1, rnd.choice([None, 1, 2, 3]), rnd.choice([None] + list(range(-5, 90))),
               rnd.choice(["2025-01-01-1", "2025-01-01-1", "2025-01-01-2"]))
        events.extend([row] * rnd.choice([1, 1, 2]))
    return calls, events


def expected(calls, events, mode, tol=3):
    hour_calls = [c for c in calls if c[12] == "2025-01-01" and c[13] == 1]
    hour_events = [e for e in events if e[5] == "2025-01-01-1"]

    def key(c):
        return c[8] if c[11] == "MT" else c[9]

    def band(kind, sub, anchor):
        return [e[4] for e in hour_events if e[0] == kind and sub is not None and e[1] == sub
                and anchor is not None and e[4] is not None and anchor - tol <= e[4] <= anchor + tol]

    windows = []
    if mode == detection.TIGHTEST:
        for c in {(c[0], c[1], c[5], key(c)) for c in hour_calls}:
            acts, deacts = band(ACT, c[3], c[1]), band(DEACT, c[3], c[2])
            if acts or deacts:
                windows.append((c, max(acts) if acts else None, min(deacts) if deacts else None))
    else:
        for row in hour_calls:
            c = (row[0], row[1], row[5], key(row))
            for a in band(ACT, c[3], c[1]):
                for d in band(DEACT, c[3], c[2]):
                    windows.append((c, a, d))
    out = Counter()
    for c, a, d in windows:
        if a is None or d is None or a > d:
            continue
        for e in hour_events:
            if e[1] is not None and e[1] == c[3] and e[4] is not None and a <= e[4] <= d:
                out[(c[0], c[1], c[2], a, d, e[0], e[3], e[1], e[4], e[5])] += 1
    return out


def test_detection_matches_brute_force(spark):
    for seed in range(3):
        calls, events = random_inputs(seed)
        c = spark.createDataFrame(calls, schemas.CALLS)
        e = spark.createDataFrame(events, schemas.EVENTS)
        for mode in (detection.TIGHTEST, detection.ALL_PAIRS):
            got = Counter(tuple(r) for r in detection.detect_hour(c, e, "2025-01-01", 1, mode).collect())
            assert got == expected(calls, events, mode), (seed, mode)


def test_batch_by_batch_equals_one_merge(spark):
    rnd = random.Random(11)
    stored = [(u, f"s{u}", None, rnd.choice([None, 100, 200])) for u in range(20)]
    incoming = [(rnd.randrange(30), f"i{i}", None, rnd.choice([None, 50, 100, 150, 200, 250]), rnd.randint(1, 4))
                for i in range(80)]
    s = spark.createDataFrame(stored, schemas.USERS)
    inc = spark.createDataFrame(incoming, schemas.USER_UPDATES)
    once = {tuple(r) for r in upsert(s, inc, columns=schemas.USER_COLUMNS).collect()}
    current = s
    for b in range(1, 5):
        current = spark.createDataFrame(
            upsert(current, inc.where(f"batch_id = {b}"), columns=schemas.USER_COLUMNS).collect(), schemas.USERS)
    assert {tuple(r) for r in current.collect()} == once
