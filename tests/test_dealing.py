"""A task's share of a table does not grow with the table, and groups are not collected before rows are dealt."""

from __future__ import annotations

import duckdb
import pytest

from celltrace import schemas
from celltrace.plans import activity, detection, quality
from celltrace.sources import lake

from .conftest import assert_same_bag


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up calls and events: repeated rows, calls with several spans, calls that start together."""
    d = tmp_path_factory.mktemp("dealing")
    calls = [(1, "a", 100, 200), (1, "a", 100, 200), (2, "a", 100, 150), (3, "a", 200, 300), (3, "a", 120, 130), (4, "a", 290, 10_000_000), (5, "a", 5000, 5001),
             (5, "a", 301, 302), (6, "a", 303, 303), (7, "b", 100, 200), (8, "b", 201, 300), (9, None, 100, 200), (10, "b", 150, 140), (11, "b", None, 200)]
    columns = [c if c in ("call_id", "start_ts", "end_call_ts") else f"CAST({'phone' if c == 'from_phone_enc' else 'NULL'} AS {schemas.CALLS[c].dataType.simpleString()}) AS {c}"
               for c in schemas.CALLS.fieldNames()]
    spark.createDataFrame(calls, "call_id long, phone string, start_ts long, end_call_ts long").selectExpr(*columns).write.parquet(f"{d}/sip_invite.parquet")
    events = [("moved", phone, 1, eci, t, hour) for phone, eci, t, hour in [("a", 7, 1, "h")] * 3 + [("a", 8, 1, "h"), ("a", None, 2, "h"), ("a", 7, 3, None), ("a", 7, 3, None), (None, 7, 1, "h")]]
    spark.createDataFrame(events, "event_id string, msisdn string, imsi long, eci long, event_time long, date_hour string").select(*schemas.EVENT_COLUMNS).write.parquet(f"{d}/ebs.parquet")
    return str(d)


def connection(folder):
    db = duckdb.connect()
    for table in ("sip_invite", "ebs"):
        db.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet/*.parquet'")
    return db


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job, sql", [(activity.subscriber_hourly_events, activity.SUBSCRIBER_HOURLY_EVENTS_SQL),
                                      (quality.event_duplicates_hourly, quality.EVENT_DUPLICATES_BY_HOUR_SQL)])
def test_rows_are_dealt_before_they_are_grouped(spark, folder, job, sql):
    got = job(spark, folder)
    assert "Aggregate" not in plan_of(got).rpartition("Exchange")[2]
    assert_same_bag(got.collect(), connection(folder).execute(sql).fetchall())


def test_overlaps_of_calls_with_one_span_are_not_collected(spark, folder):
    got = activity.overlapping_calls(spark, folder)
    above_join = plan_of(got).partition("Join")[0]
    assert "Union" in above_join and "Aggregate" not in above_join and "Exchange" not in above_join
    want = connection(folder).execute(activity.OVERLAPPING_CALLS_SQL).fetchall()
    assert len(want) > 5
    assert_same_bag(got.collect(), want)


def test_detected_cells_are_joined_in_as_many_tasks_as_rows_need(spark, folder):
    plan = plan_of(detection.detect_cells(lake.read_calls(spark, folder), lake.read_events(spark, folder)))
    assert plan.count("REPARTITION_BY_NUM") == 3
