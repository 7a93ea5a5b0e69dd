"""Locations of calls, stays and spans of any length against plain Python."""

from __future__ import annotations

import random
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from celltrace import schemas
from celltrace.operators.range_join import interval_join, levels_for
from celltrace.plans import activity
from tests.conftest import assert_same_bag, data_dir


def number(phone: str | None) -> str | None:
    return None if phone is None else re.sub("^0+", "", re.sub(r"^\+", "", phone.strip())) or None


def plain_locations(calls: list[tuple], events: list[tuple]) -> list[tuple]:
    sims = defaultdict(set)
    for _, phone, imsi, *_ in events:
        if number(phone):
            sims[imsi].add(number(phone))
    seen, markers = defaultdict(set), defaultdict(set)
    for kind, phone, imsi, eci, t, _ in events:
        who = number(phone) or (next(iter(sims[imsi])) if imsi is not None and len(sims[imsi]) == 1 else None)
        if who and t is not None:
            markers[who, kind].add(t)
            if eci is not None:
                seen[who].add((t, eci))
    seen, markers = ({k: sorted(v) for k, v in x.items()} for x in (seen, markers))
    best = {}
    for c in calls:
        who = number(c[8] if c[11] == "MT" else c[9])
        version = (c[5] is not None, c[5] or 0, c[1] is not None, c[1] or 0)
        old = best.get(c[0])
        if old is None or version > old[0] or version == old[0] and (who is not None, ) > (old[3] is not None, ) or (
                version == old[0] and who is not None and old[3] is not None and who < old[3]):
            best[c[0]] = version, c[1], c[5], who
    out = []
    for call_id, (_, start, end, who) in best.items():
        def near(kind, t):
            m = markers.get((who, kind), []) if who and t is not None else []
            return m[bisect_left(m, t - 3): bisect_right(m, t + 3)] if t is not None else []
        a, d = max(near(schemas.ACTIVATE, start), default=None), min(near(schemas.DEACTIVATE, end), default=None)
        status = ("no_subscriber" if who is None else "no_markers" if a is None and d is None else "no_activation" if a is None
                  else "no_deactivation" if d is None else "inverted" if a > d else "ok")
        cells = [e for t, e in seen.get(who, []) if a <= t <= d] if status == "ok" else []
        out.append((call_id, start, end, who, a, d, status, [k for k, _ in groupby(cells)]))
    return out


def test_spans_of_any_length(spark, tmp_path):
    """One call ends, and one bearer is given up, at a time in milliseconds."""
    d = data_dir("sf0.001")
    calls, events = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("sip_invite", "ebs"))
    one = calls.where("call_type = 'MO' AND from_phone_enc IS NOT NULL").orderBy("start_ts").limit(1).withColumn("end_call_ts", F.col("start_ts") * 1000)
    late = events.where("event_id = 'l_bearer_deactivate' AND msisdn IS NOT NULL").limit(1).withColumn("event_time", F.col("event_time") * 1000)
    last = late.select(F.lit(schemas.ACTIVATE).alias("event_id"), "msisdn", "imsi", "eci", (F.col("event_time") / 1000 + 10**7).cast("long").alias("event_time"), "date_hour")
    calls.unionByName(one).write.parquet(f"{tmp_path}/sip_invite.parquet")
    events.unionByName(late).unionByName(last).write.parquet(f"{tmp_path}/ebs.parquet")
    import duckdb
    con = duckdb.connect()
    for t in ("sip_invite", "ebs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tmp_path}/{t}.parquet/*.parquet')")
    for job, sql in ((activity.overlapping_calls, activity.OVERLAPPING_CALLS_SQL), (activity.bearer_sessions, activity.BEARER_SESSIONS_SQL)):
        assert_same_bag(job(spark, str(tmp_path)).collect(), con.execute(sql).fetchall())


def test_levels_of_bins_find_every_pair_once(spark):
    rng = random.Random(5)
    spans = [(i, "a", lo, lo + rng.choice([-1, 0, 7, 900, 10**5, 10**7])) for i in range(60) for lo in [rng.randint(-10**6, 10**6)]]
    points = [(i, "a", rng.randint(-2 * 10**6, 2 * 10**6)) for i in range(300)]
    left, right = spark.createDataFrame(spans, "id long, k string, lo long, hi long"), spark.createDataFrame(points, "p long, pk string, t long")
    levels = levels_for(left, F.col("lo"), F.col("hi"), 5)
    assert levels > 2
    got = interval_join(left, right, [("k", "pk")], "lo", "hi", "t", bin_size=5, levels=levels).select("id", "p").collect()
    assert sorted(map(tuple, got)) == sorted((i, p) for i, _, lo, hi in spans for p, _, t in points if lo <= t <= hi)
