"""The three-call golden sample and partition replacement on reruns."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from celltrace import schemas
from celltrace.operators.tables import list_partitions, replace_partitions
from celltrace.plans import detection

# Golden sample: three calls of one hour and the five events of each
# subscriber, as (time, cell); the first event is the activation, the last
# the deactivation, the rest are requests.
GOLDEN = [
    (10001, "MO", "+09876543210", 40, 60, [(37, 74559), (38, 31333), (39, 31397), (40, 61529), (60, 21621)]),
    (10002, "MT", "+12345678901", 38, 49, [(35, 24090), (36, 98274), (37, 22678), (38, 11478), (47, 87873)]),
    (10003, "MO", "+09876543212", 42, 60, [(39, 54867), (40, 92717), (41, 29812), (42, 66282), (57, 43763)]),
]


def golden_inputs(spark, call_phone=lambda p: p):
    calls, events = [], []
    for cid, kind, phone, start, end, evs in GOLDEN:
        to_p, from_p = (call_phone(phone), "+0000") if kind == "MT" else ("+0000", call_phone(phone))
        calls.append((cid, start, start, start, start, end, "BYE", "NORMAL", to_p, from_p, "SUCCESS", kind,
                      "2023-10-01", 5))
        for i, (t, eci) in enumerate(evs):
            kind_e = schemas.ACTIVATE if i == 0 else schemas.DEACTIVATE if i == len(evs) - 1 else "request"
            events.append((kind_e, phone, 1, eci, t, "2023-10-01-5"))
    return spark.createDataFrame(calls, schemas.CALLS), spark.createDataFrame(events, schemas.EVENTS)


def test_golden_sample_both_pipelines(spark):
    calls, events = golden_inputs(spark)
    for mode in (detection.TIGHTEST, detection.ALL_PAIRS):
        out = detection.detect_hour(calls, events, "2023-10-01", 5, mode)
        assert [(f.name, f.dataType) for f in out.schema.fields] == \
            [(f.name, f.dataType) for f in schemas.CELL_DETECT.fields]
        rows = out.collect()
        assert len(rows) == 15
        windows = {(r.call_id, r.activate_time, r.deactivate_time) for r in rows}
        assert windows == {(10001, 37, 60), (10002, 35, 47), (10003, 39, 57)}


def test_golden_sample_without_plus(spark):
    calls, events = golden_inputs(spark, call_phone=lambda p: p.lstrip("+"))
    assert detection.detect_hour(calls, events, "2023-10-01", 5).count() == 0
    assert detection.detect_hour(calls, events, "2023-10-01", 5, normalized=True).count() == 15


def _rows(spark, hour_labels):
    data = [(1, 1, 2, 1, 2, "request", 7, "+01", 1, h) for h in hour_labels]
    return spark.createDataFrame(data, schemas.CELL_DETECT)


def test_replace_partitions_clears_hours_that_came_out_empty(spark):
    path = tempfile.mkdtemp(prefix="celltrace-replace-") + "/t"
    name = "replace_check"
    day = [f"2023-10-01-{h}" for h in range(24)]
    replace_partitions(_rows(spark, ["2023-09-30-23"]), name, path, schemas.CELL_DETECT, "date_hour",
                       ["2023-09-30-23"])
    replace_partitions(_rows(spark, ["2023-10-01-9", "2023-10-01-10"]), name, path, schemas.CELL_DETECT,
                       "date_hour", day)
    replace_partitions(_rows(spark, ["2023-10-01-9"]), name, path, schemas.CELL_DETECT, "date_hour", day)
    hours = sorted(r[0] for r in spark.table(name).select("date_hour").collect())
    assert hours == ["2023-09-30-23", "2023-10-01-9"]
    assert sorted(list_partitions(spark, name)) == ["date_hour=2023-09-30-23", "date_hour=2023-10-01-9"]
    empty = _rows(spark, []).where(F.lit(False))
    replace_partitions(empty, name, path, schemas.CELL_DETECT, "date_hour", day)
    assert [r[0] for r in spark.table(name).select("date_hour").collect()] == ["2023-09-30-23"]


def test_detection_of_empty_inputs(spark):
    calls = spark.createDataFrame([], schemas.CALLS)
    events = spark.createDataFrame([], schemas.EVENTS)
    for mode in (detection.TIGHTEST, detection.ALL_PAIRS):
        assert detection.detect_day(calls, events, "2023-10-01", mode).count() == 0


def test_replace_partitions_with_known_filled_hours(spark):
    path = tempfile.mkdtemp(prefix="celltrace-replace-") + "/t"
    name = "replace_filled_check"
    day = [f"2023-10-01-{h}" for h in range(24)]
    replace_partitions(_rows(spark, ["2023-10-01-9", "2023-10-01-10"]), name, path, schemas.CELL_DETECT,
                       "date_hour", day)
    new = _rows(spark, ["2023-10-01-10"])
    replace_partitions(new, name, path, schemas.CELL_DETECT, "date_hour", day,
                       filled=new.select("date_hour").distinct())
    assert [r[0] for r in spark.table(name).select("date_hour").collect()] == ["2023-10-01-10"]
