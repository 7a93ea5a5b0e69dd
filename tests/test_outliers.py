"""Outlier times, odd dates and line endings: made-up rows that once stopped jobs or slipped through."""

from __future__ import annotations

import random

import pytest

from celltrace import schemas
from celltrace.operators.graph import connected_components
from celltrace.plans import approximate, detection, ingest, quality
from tests.conftest import data_dir


def test_microsecond_and_largest_times(spark, tmp_path):
    d = data_dir("sf0.001")
    for table, column in (("sip_invite", "start_ts"), ("ebs", "event_time")):
        rows = spark.read.parquet(f"{d}/{table}.parquet")
        odd = rows.limit(3).withColumn(column, (rows[column] * 1_000_000)).unionByName(rows.limit(2).selectExpr(
            *[f"9223372036854775807 AS {c}" if c == column else c for c in rows.columns]))
        rows.unionByName(odd).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (quality.validate_calls, quality.validate_events, quality.late_event_profile,
                approximate.distinct_subscribers_per_cell_approx, detection.cell_detect_tightest):
        assert job(spark, str(tmp_path)).count() > 0


def test_partition_values_with_slashes_are_counted(spark):
    row = spark.read.schema(schemas.CALLS).parquet(data_dir("sf0.001") + "/sip_invite.parquet").limit(4)
    ingest.ingest_call_table(row.selectExpr(*["'04/03/2025' AS part_date" if c == "part_date" else c for c in row.columns]), "slashed_calls")
    counts = ingest.partition_counts(spark, "slashed_calls").collect()
    assert {r["part_date"] for r in counts} == {"04/03/2025"} and sum(r["n_rows"] for r in counts) == 4


@pytest.mark.parametrize("labels", [["2025-3-4-5"], [f"2025-03-{d:02d}-{h}" for d in range(1, 32) for h in range(24)]])
def test_hours_are_matched_by_their_labels(spark, labels):
    calls = spark.createDataFrame([(x.rpartition("-")[0], int(x.rpartition("-")[2])) for x in labels], "part_date string, part_hour long")
    events = spark.createDataFrame([(x,) for x in labels], "date_hour string")
    c, e = detection.slice_hours(calls, events, labels)
    assert c.count() == e.count() == len(labels)


def test_long_chain_is_one_component(spark):
    ids = random.Random(2).sample(range(10_000), 3_000)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    got = connected_components(edges.selectExpr("src AS id").union(edges.select("dst")), edges)
    assert {r["component"] for r in got.select("component").distinct().collect()} == {min(ids)}
