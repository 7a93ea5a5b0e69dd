"""Physical plans: filters reach the scan, no all-pairs joins, no Python on the hot path."""

from __future__ import annotations

import re

import pytest

from celltrace.plans import  detection
from celltrace.sources import lake
from tests.conftest import assert_same_bag, data_dir, duck

BAD_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hour_detection_reads_only_its_slice(spark):
    d = data_dir("sf0.01")
    df = detection.detect_hour(lake.read_calls(spark, d), lake.read_events(spark, d), "2025-03-04", 10)
    plan = _plan(df)
    assert "EqualTo(part_date,2025-03-04)" in plan and "EqualTo(part_hour,10)" in plan
    assert "EqualTo(date_hour,2025-03-04-10)" in plan
    assert "response_ts" not in plan and "imsi" not in plan
    for node in BAD_JOINS + PYTHON_NODES:
        assert node not in plan


def test_day_detection_pushes_the_day(spark):
    d = data_dir("sf0.01")
    plan = _plan(detection.detect_day(lake.read_calls(spark, d), lake.read_events(spark, d), "2025-03-04"))
    assert "EqualTo(part_date,2025-03-04)" in plan and "In(date_hour," in plan


def test_detection_from_tables_prunes_partitions(spark):
    d = data_dir("sf0.01")
    df = detection.cell_detect_from_tables(spark, d)
    filters = re.findall(r"PartitionFilters: \[([^\]]*)", _plan(df))
    assert any("part_date" in f and "2025-03-04" in f for f in filters)
    assert any(re.search(r"date_hour#\d+ = 2025-03-04-10", f) for f in filters)
    assert_same_bag(df.collect(), duck(d).execute(detection.TIGHTEST_WINDOW_EVENTS_SQL).fetchall())


def test_range_joins_key_on_time_bins(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        d = data_dir("sf0.01")
        df = detection.detect_hour(lake.read_calls(spark, d), lake.read_events(spark, d), "2025-03-04", 10)
        plan = df._jdf.queryExecution().sparkPlan().toString()
        joins = [line for line in plan.split("\n") if "SortMergeJoin" in line]
        assert len(joins) == 2
        assert all("_time_bin" in j for j in joins)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
