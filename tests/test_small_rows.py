"""Operators on small rows built here, including odd ones (NULLs, repeats, inverted spans)."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from celltrace import schemas
from celltrace.functions.phones import normalize_phone, phone_format, subscriber_key
from celltrace.operators.range_join import interval_join
from celltrace.operators.tables import cluster_by
from celltrace.operators.upsert import upsert
from celltrace.plans import detection
from celltrace.sources.lake import from_rows

ACT, DEACT, REQ = schemas.ACTIVATE, schemas.DEACTIVATE, "request"
HOUR = "2024-01-01-9"


def _call(cid, sub, start, end, kind="MO"):
    # Made-up call rows: subscriber as caller unless MT.
    to_p, from_p = (sub, "+0999") if kind == "MT" else ("+0999", sub)
    return (cid, start, start, start, start, end, "BYE", "NORMAL", to_p, from_p, "SUCCESS", kind,
            "2024-01-01", 9)


def _ev(kind, sub, t, hour=HOUR, eci=None):
    return (kind, sub, 1, eci if eci is not None else t, t, hour)


def edge_inputs(spark):
    """Ten calls covering ties, misses, inversions, NULLs and repeats, with hand-worked answers."""
    calls = [
        _call(1, "A", 100, 120), _call(2, "B", 100, 120), _call(3, "C", 100, 102, "MT"),
        _call(4, "D", 100, 120, None), _call(5, "E", 100, 120), _call(5, "E", 100, 120),
        _call(6, None, 100, 120), _call(7, "F", 100, 120), _call(8, "G", 100, 102),
        _call(9, "H", 100, 120), _call(10, "I", 100, None),
    ]
    ev = [
        _ev(ACT, "A", 98), _ev(REQ, "A", 100), _ev(ACT, "A", 102), _ev(REQ, "A", 110),
        _ev(DEACT, "A", 118), _ev(DEACT, "A", 122),
        _ev(ACT, "B", 96), _ev(REQ, "B", 110), _ev(DEACT, "B", 120),
        _ev(DEACT, "C", 99), _ev(ACT, "C", 103),
        _ev(ACT, "D", 97), _ev(REQ, "D", 110), _ev(DEACT, "D", 123),
        _ev(ACT, "E", 100), _ev(DEACT, "E", 120),
        _ev(ACT, None, 100), _ev(DEACT, None, 120),
        _ev(ACT, "F", 100), _ev(ACT, "F", 100), _ev(DEACT, "F", 120),
        _ev(ACT, "G", 98), _ev(DEACT, "G", 101), _ev(ACT, "G", 103),
        _ev(ACT, "H", 100), _ev(DEACT, "H", 120, hour="2024-01-01-10"),
        _ev(ACT, "I", 100), _ev(DEACT, "I", 120),
    ]
    return (spark.createDataFrame(calls, schemas.CALLS), spark.createDataFrame(ev, schemas.EVENTS))


def test_edge_fixture_counts(spark):
    calls, events = edge_inputs(spark)
    tight = detection.detect_hour(calls, events, "2024-01-01", 9, detection.TIGHTEST).collect()
    pairs = detection.detect_hour(calls, events, "2024-01-01", 9, detection.ALL_PAIRS).collect()
    assert len(tight) == 11
    assert len(pairs) == 33
    per_call = Counter(r.call_id for r in tight)
    assert per_call == Counter({1: 3, 4: 3, 5: 2, 7: 3})
    pair_calls = Counter(r.call_id for r in pairs)
    assert pair_calls == Counter({1: 18, 4: 3, 5: 4, 7: 6, 8: 2})
    assert not Counter(tuple(r) for r in tight) - Counter(tuple(r) for r in pairs)


def test_normalize_phone_laws(spark):
    # Made-up phone spellings.
    values = ["+012", "012", "12", "12 ", " +0012", "+", "000", "1 2", None, "+0+1"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = dict(df.select("v", normalize_phone("v").alias("n")).collect())
    assert got["+012"] == got["012"] == got["12"] == got["12 "] == got[" +0012"] == "12"
    assert got["+"] is None and got["000"] is None and got[None] is None
    assert got["1 2"] == "1 2" and got["+0+1"] == "+1"
    # Normalising twice changes nothing for digit spellings; a value such as
    # "+0+1" keeps a second sign after one pass, so it is left out here.
    digits = df.where(F.col("v").rlike(r"^\s*\+?[0-9]+\s*$"))
    again = digits.select(normalize_phone(normalize_phone("v")).alias("a"), normalize_phone("v").alias("b"))
    assert all(r.a == r.b for r in again.collect())


def test_phone_format_classes(spark):
    values = {"+01234567890": "canonical", "01234567890": "no_plus", "1234567890": "no_zero",
              " +01234567890": "padded", "01234567890 ": "padded", "+0123": "other", None: "null",
              "0123456789": "other"}
    df = spark.createDataFrame([(k,) for k in values], "v string")
    got = dict(df.select("v", phone_format("v").alias("f")).collect())
    assert got == values


def test_subscriber_key_rule(spark):
    rows = [("MT", "to", "from"), ("MO", "to", "from"), ("mt", "to", "from"), (None, "to", "from"),
            ("XX", "to", "from"), ("MT", None, "from")]
    df = spark.createDataFrame(rows, "call_type string, to_phone_enc string, from_phone_enc string")
    assert [r[0] for r in df.select(subscriber_key()).collect()] == ["to", "from", "from", "from", "from", None]


def test_interval_join_matches_brute_force(spark):
    rnd = random.Random(5)
    left = [(i, rnd.choice(["a", "b", None]), rnd.randint(-500, 500), rnd.randint(-500, 500))
            for i in range(150)]
    left += [(999, "a", None, 10), (998, "a", 5, None)]
    right = [(j, rnd.choice(["a", "b", None]), rnd.choice([None, rnd.randint(-700, 700)]))
             for j in range(400)]
    l = spark.createDataFrame(left, "id int, k string, lo long, hi long")
    r = spark.createDataFrame(right, "rid int, rk string, t long")
    for size in (1, 7, 300):
        got = Counter((x.id, x.rid) for x in interval_join(l, r, [("k", "rk")], "lo", "hi", "t", size).collect())
        exp = Counter((a[0], b[0]) for a in left for b in right
                      if a[1] is not None and a[1] == b[1] and None not in (a[2], a[3], b[2])
                      and a[2] <= b[2] <= a[3])
        assert got == exp


def test_upsert_rules(spark):
    stored = spark.createDataFrame([(1, "a", None, 100), (2, "b", None, 100), (3, "c", None, 100),
                                    (5, "e", None, 100), (6, "f", None, None)], schemas.USERS)
    incoming = spark.createDataFrame(
        [(1, "a2", None, 100, 1), (2, "b2", None, 200, 1), (2, "b3", None, 300, 2), (3, "c0", None, 50, 1),
         (4, "d", None, 100, 1), (6, "f2", None, 10, 1), (7, "x", None, None, 1)], schemas.USER_UPDATES)
    latest = {r.user_id: (r.name, r.ts) for r in upsert(stored, incoming, columns=schemas.USER_COLUMNS).collect()}
    assert latest == {1: ("a2", 100), 2: ("b3", 300), 3: ("c", 100), 4: ("d", 100), 5: ("e", 100),
                      6: ("f2", 10)}
    wins = {r.user_id: (r.name, r.ts) for r in upsert(stored, incoming, incoming_wins=True,
                                                         columns=schemas.USER_COLUMNS).collect()}
    assert wins[3] == ("c0", 50) and wins[5] == ("e", 100) and 7 not in wins
    again = upsert(upsert(stored, incoming, columns=schemas.USER_COLUMNS), incoming,
                   columns=schemas.USER_COLUMNS)
    assert {r.user_id: (r.name, r.ts) for r in again.collect()} == latest


def test_rows_clustered_by_key_stay_together_in_order(spark):
    rows = [_ev(ACT, None if i % 11 == 0 else f"+{i % 5}", i) for i in range(60)] + [_ev(ACT, "+1", 1)] * 2
    table = from_rows(spark, rows, schemas.EVENTS)
    assert table.schema == schemas.EVENTS
    key = table.columns[1]
    placed = cluster_by(table, key, 4).withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id())
    got = placed.orderBy("place").collect()
    assert Counter(tuple(r)[:len(table.columns)] for r in got) == Counter(rows)
    parts = {p: [r[key] for r in got if r["part"] == p] for p in {r["part"] for r in got}}
    assert 1 < len(parts) <= 4
    assert all(keys == sorted(keys, key=lambda k: (k is not None, k or "")) for keys in parts.values())
    assert sum(len(set(keys)) for keys in parts.values()) == len({r[key] for r in got})


def _busy_subscriber(spark, copies):
    # Made-up input: one phone in overlapping calls that reports two cells, ``copies`` times a second each.
    calls = [_call(i, "A", 100 + i, 140 + i) for i in range(20)]
    events = [_ev(kind, "A", t, eci=eci) for kind, times in ((ACT, range(100, 120)), (DEACT, range(140, 160))) for t in times for eci in (1, 2)]
    events += [_ev(REQ, "A", t, eci=eci) for t in range(120, 140) for eci in (1, 2)] * copies
    return spark.createDataFrame(calls, schemas.CALLS), spark.createDataFrame(events, schemas.EVENTS)


def test_rows_of_a_window_do_not_grow_with_repeated_cells(spark):
    few, many = (detection.detect_cells(*_busy_subscriber(spark, n)) for n in (1, 30))
    assert few.count() == many.count()
    whole = detection.detect(*_busy_subscriber(spark, 30))
    assert many.agg(F.sum("n")).first()[0] == whole.count() > 10 * few.count()
