"""Compaction of partitioned tables: same rows, few files, compact partitions untouched, stops harmless."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from celltrace import schemas
from celltrace.operators import compaction
from celltrace.operators.tables import declare_table, read_table, to_folder
from celltrace.sources import lake
from tests.conftest import assert_same_bag, data_dir

SCHEMA = "n long, hour string"


def small_table(spark, path: str, name: str) -> list[tuple]:
    """Five appends to odd partition values, and one partition of a single file."""
    rows = [(i % 7, h) for i in range(40) for h in ("a", "", None, "x/y=%1 'q'")]
    for k in range(5):
        (spark.createDataFrame(rows[k::5], SCHEMA).withColumn("hour", to_folder("hour")).coalesce(1)
         .write.mode("append").partitionBy("hour").parquet(path))
    spark.createDataFrame([(1, "once")], SCHEMA).write.mode("append").partitionBy("hour").parquet(path)
    declare_table(spark, name, path, spark.createDataFrame([], SCHEMA).schema, ["hour"])
    return rows + [(1, "once")]


def files(spark, name: str) -> dict:
    return {r["partition"]: r for r in compaction.partition_files(spark, name, "hour").collect()}


def test_rows_stay_and_files_get_few(spark, tmp_path):
    rows = small_table(spark, f"{tmp_path}/t", "many_files")
    old = files(spark, "many_files")
    assert {r["n_files"] for r in old.values()} == {1, 5}
    report = {r["partition"]: r["moved"] for r in compaction.compact_partitions(spark, "many_files", "hour", f"{tmp_path}/new").collect()}
    new = files(spark, "many_files")
    assert report == {p: p != "once" for p in old}
    assert {r["n_files"] for r in new.values()} == {1} and new["once"] == old["once"]
    assert_same_bag(read_table(spark, "many_files").collect(), rows)
    again = compaction.compact_partitions(spark, "many_files", "hour", f"{tmp_path}/new")
    assert again.where("moved").count() == 0 and files(spark, "many_files") == new


def test_large_partitions_get_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "FILE_BYTES", 1000)
    monkeypatch.setattr(compaction, "MERGED_BYTES", 4000)
    events = lake.read_events(spark, data_dir("sf0.001")).withColumn("date_hour", F.lit("h"))
    events.repartition(60).write.partitionBy("date_hour").parquet(f"{tmp_path}/t")
    declare_table(spark, "large_hour", f"{tmp_path}/t", schemas.EVENTS, ["date_hour"])
    compaction.compact_partitions(spark, "large_hour", "date_hour", f"{tmp_path}/new")
    after = compaction.partition_files(spark, "large_hour", "date_hour").first()
    assert 1 < after["n_files"] <= 1 + after["n_bytes"] // 1000
    assert_same_bag(read_table(spark, "large_hour", schemas.EVENT_COLUMNS).collect(), events.select(schemas.EVENT_COLUMNS).collect())


def test_a_stop_or_a_new_file_leaves_the_table_whole(spark, tmp_path, monkeypatch):
    rows = small_table(spark, f"{tmp_path}/t", "stopped_table")
    merge = compaction._write_merged

    def stop(*args):
        merge(*args)
        raise InterruptedError

    def append(*args):
        merge(*args)
        spark.createDataFrame([(99, "a")], SCHEMA).write.mode("append").partitionBy("hour").parquet(f"{tmp_path}/t")

    monkeypatch.setattr(compaction, "_write_merged", stop)
    with pytest.raises(InterruptedError):
        compaction.compact_partitions(spark, "stopped_table", "hour", f"{tmp_path}/new")
    assert_same_bag(read_table(spark, "stopped_table").collect(), rows)
    monkeypatch.setattr(compaction, "_write_merged", append)
    report = compaction.compact_partitions(spark, "stopped_table", "hour", f"{tmp_path}/new")
    assert {r["partition"] for r in report.where("NOT moved").collect()} == {"a", "once"}
    assert_same_bag(read_table(spark, "stopped_table").collect(), rows + [(99, "a")])
