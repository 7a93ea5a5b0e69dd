"""Jobs without one fixed answer, checked against their laws and brute force."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np

from celltrace.plans import (activity, approximate, detection, ingest,
                             quality)
from tests.conftest import assert_same_bag, data_dir, duck

D = "sf0.01"


def test_dedupe_calls_keeps_latest_end(spark):
    d = data_dir("odd")
    got = quality.dedupe_calls(spark, d).collect()
    expected = dict(duck(d).execute(quality.DEDUPED_CALL_END_SQL).fetchall())
    assert len(got) == len(expected)
    stored = {tuple(r) for r in duck(d).execute("SELECT * FROM sip_invite").fetchall()}
    for r in got:
        assert r.end_call_ts == expected[r.call_id]
        assert tuple(r) in stored


def test_record_metadata_stamps(spark):
    d = data_dir("odd")
    rows = ingest.record_metadata(spark, d).collect()
    assert len(rows) == duck(d).execute("SELECT count(*) FROM sip_invite").fetchall()[0][0]
    times = {r._commit_time for r in rows}
    assert len(times) == 1 and re.fullmatch(r"\d{17}", times.pop())
    for r in rows:
        assert r._record_key == str(r.call_id)
        if r.part_date is not None and r.part_hour is not None:
            assert r._partition_path == f"{r.part_date}/{r.part_hour}"


def test_ingest_write_stats(spark):
    d = data_dir("odd")
    got = ingest.ingest_write_stats(spark, d).collect()
    expected = duck(d).execute(
        "SELECT part_date, part_hour, count(*), count(DISTINCT call_id) FROM sip_invite GROUP BY ALL").fetchall()
    assert_same_bag([(r.part_date, r.part_hour, r.num_writes, r.distinct_keys) for r in got], expected)
    for r in got:
        assert r.num_inserts == r.num_writes and r.num_updates == 0 and r.bytes_written > 0


def test_register_partitions_matches_catalog(spark):
    d = data_dir("odd")
    got = ingest.register_partitions(spark, d).collect()
    assert sum(r.n_rows for r in got) == duck(d).execute("SELECT count(*) FROM sip_invite").fetchall()[0][0]
    assert len(spark.sql("SHOW PARTITIONS sip_invite").collect()) == len(got)


def test_distinct_subscribers_estimate_within_bounds(spark):
    d = data_dir(D)
    got = {(r.eci, r.day): r.n_subscribers_est
           for r in approximate.distinct_subscribers_per_cell_approx(spark, d).collect()}
    exact = duck(d).execute("""
        SELECT eci, strftime(make_timestamp(event_time * 1000000), '%Y-%m-%d'), count(DISTINCT msisdn)
        FROM ebs WHERE eci IS NOT NULL AND msisdn IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
    """).fetchall()
    assert len(got) == len(exact)
    for eci, day, n in exact:
        assert abs(got[(eci, day)] - n) <= max(2, 0.05 * n)


def test_duration_quantiles_rank_error(spark):
    d = data_dir("odd")
    got = {r.direction: r for r in approximate.call_duration_quantiles_approx(spark, d).collect()}
    rows = duck(d).execute("""
        SELECT CASE WHEN call_type = 'MO' THEN 'MO' WHEN call_type = 'MT' THEN 'MT' ELSE 'OTHER' END,
               end_call_ts - answer_ts
        FROM (SELECT DISTINCT * FROM sip_invite)
        WHERE call_state = 'SUCCESS' AND answer_ts IS NOT NULL AND end_call_ts IS NOT NULL
          AND end_call_ts >= answer_ts
    """).fetchall()
    by_dir = defaultdict(list)
    for k, v in rows:
        by_dir[k].append(v)
    assert set(got) == set(by_dir)
    for k, vals in by_dir.items():
        vals.sort()
        n = len(vals)
        assert got[k].n_calls == n
        for q, est in ((0.5, got[k].p50), (0.9, got[k].p90), (0.99, got[k].p99)):
            lo = sum(1 for v in vals if v < est)
            hi = sum(1 for v in vals if v <= est)
            assert est in vals
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_subscribers_guarantees(spark):
    d = data_dir(D)
    got = {r.msisdn: r.n_events_est for r in approximate.heavy_subscribers_approx(spark, d).collect()}
    counts = dict(duck(d).execute(
        "SELECT msisdn, count(*) FROM ebs WHERE msisdn IS NOT NULL GROUP BY msisdn").fetchall())
    m = sum(counts.values())
    for x, c in counts.items():
        if c >= 0.01 * m:
            assert x in got
        if c < 0.009 * m:
            assert x not in got
    for x, est in got.items():
        assert abs(est - counts[x]) <= 0.001 * m


def test_laws_between_variants(spark):
    d = data_dir("odd")
    tight = Counter(tuple(r) for r in detection.cell_detect_tightest(spark, d).collect())
    pairs = Counter(tuple(r) for r in detection.cell_detect_all_pairs(spark, d).collect())
    assert not tight - pairs
    status = detection.call_window_status(spark, d).collect()
    ok_calls = {r.call_id for r in status if r.status == "ok"}
    assert ok_calls == {k[0] for k in tight}
    for r in detection.cell_detect_variant_diff(spark, d).collect():
        assert r.tightest_rows <= r.all_pairs_rows


def test_day_is_union_of_hours(spark):
    d = data_dir("odd")
    day = Counter(tuple(r) for r in detection.cell_detect_day(spark, d).collect())
    hours = Counter()
    for h in range(24):
        hours.update(tuple(r) for r in detection.cell_detect_tightest(
            spark, d, hour=h, table="cell_detect_hour_check").collect())
    assert day == hours
    pairs_day = Counter(tuple(r) for r in detection.cell_detect_day_all_pairs(spark, d).collect())
    assert not day - pairs_day


def test_bearer_sessions_and_activity_laws(spark):
    d = data_dir("odd")
    for r in activity.bearer_sessions(spark, d).collect():
        assert r.end_time is None or r.end_time >= r.start_time
        assert r.n_cells <= r.n_events
    top = activity.top_subscribers_by_events(spark, d).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))


def test_quarantine_splits_partition_the_input(spark):
    d = data_dir("odd")
    flags = quality.validate_calls(spark, d).collect()
    clean = spark.table("calls_clean").count()
    bad = spark.table("calls_quarantine").collect()
    total = duck(d).execute("SELECT count(*) FROM sip_invite").fetchall()[0][0]
    assert clean + len(bad) == total
    flagged_ids = {r.call_id for r in flags}
    assert {r.call_id for r in bad} <= flagged_ids and all(r.rules for r in bad)
    quality.validate_events(spark, d).collect()
    ev_total = duck(d).execute("SELECT count(*) FROM ebs").fetchall()[0][0]
    assert spark.table("events_clean").count() + spark.table("events_quarantine").count() == ev_total
