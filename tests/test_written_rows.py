"""Detection rows of a busy phone are written by the tasks that join them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from celltrace import schemas
from celltrace.operators import bearer
from celltrace.operators.tables import written_as_joined
from celltrace.plans import detection

from .conftest import assert_same_bag

HOUR = "2025-03-04-10"


@pytest.fixture(scope="module")
def busy(spark):
    """Made-up calls and events of one phone that repeats its markers, and of one that does not."""
    calls = [(i, 1000 + i, 1100 + i, phone, "MO", "2025-03-04", 10) for phone, ids in (("1", (1, 1, 2)), ("2", (3,))) for i in ids]
    events = ([(kind, "1", t, 7, HOUR) for kind, t in ((schemas.ACTIVATE, 1001), (schemas.DEACTIVATE, 1101)) for _ in range(5)]
              + [(schemas.ACTIVATE, "2", 1003, 8, HOUR), ("moved", "2", 1050, None, HOUR), (schemas.DEACTIVATE, "2", 1104, 8, HOUR)])
    return (spark.createDataFrame(calls, "call_id long, start_ts long, end_call_ts long, from_phone_enc string, call_type string, part_date string, part_hour long")
            .withColumn("to_phone_enc", F.lit(None).cast("string")),
            spark.createDataFrame(events, "event_id string, msisdn string, event_time long, eci long, date_hour string"))


def test_repeated_markers_are_counted(busy):
    windows = bearer.pair_windows(detection.prepare_calls(busy[0]), detection.prepare_events(busy[1]))
    assert sorted((r["call_id"], r[bearer.MULT]) for r in windows.collect()) == [(1, 50), (2, 25), (3, 1)]


@pytest.mark.parametrize("mode", [detection.TIGHTEST, detection.ALL_PAIRS])
def test_rows_are_not_moved_or_sorted_after_the_join(spark, busy, mode, tmp_path):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with written_as_joined(spark):
            rows = detection.detect(*busy, mode, deal=(1, 3))
            plan = rows._jdf.queryExecution().executedPlan().toString()
            rows.write.partitionBy("date_hour").parquet(str(tmp_path / "rows"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    above, _, below = plan.partition("SortMergeJoin")
    assert "Exchange" not in above and "Sort " not in above
    # Each side is dealt once, by hour and part.
    assert below.count("REPARTITION_BY_NUM") == 2
    written = spark.read.schema(schemas.CELL_DETECT).parquet(str(tmp_path / "rows"))
    assert_same_bag(written.select(*schemas.CELL_DETECT_COLUMNS).collect(), detection.detect(*busy, mode).collect())
    assert written.count() == (23 if mode == detection.TIGHTEST else 753)
