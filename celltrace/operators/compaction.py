"""Merging the many small files of a partitioned table into few large ones.

Each partition with too many files is written again to a folder of its own.
Then the catalog is told the new place, one partition at a time, so a reader
finds either all old files of a partition or all new ones.  A run that stops
before that leaves files that nobody reads, and the next run starts again.

The replaced files stay where they are: readers may still be using them, and
they were written by other jobs.  ``compact_partitions`` names the folders that
the table no longer reads, for whoever looks after the storage.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace.operators.tables import sql_value, sub_folders

#: A partition may have one file, and one more for each full 64 MiB that it holds.
FILE_BYTES = 64 << 20
#: Bytes of old files for each new one: four times as many, as merged files are smaller than the sum of their parts.
MERGED_BYTES = 4 * FILE_BYTES

PARTITION_FILES = "partition string, n_rows long, n_files long, n_bytes long, folder string"


def partition_files(spark: SparkSession, name: str, partition_col: str) -> DataFrame:
    """What each partition holds, under its value as it is filed: partition, n_rows, n_files, n_bytes, folder."""
    spark.catalog.refreshTable(name)
    files = (spark.table(name).select(F.col(partition_col).alias("partition"), F.col("_metadata.file_path").alias("file"),
                                      F.col("_metadata.file_size").alias("size"))
             .groupBy("partition", "file").agg(F.count(F.lit(1)).alias("rows"), F.first("size").alias("size")))
    return files.groupBy("partition").agg(
        F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("n_files"), F.sum("size").alias("n_bytes"),
        F.regexp_replace(F.min("file"), "/[^/]*$", "").alias("folder"))


def compact_partitions(spark: SparkSession, name: str, partition_col: str, root: str) -> DataFrame:
    """Write the partitions of table ``name`` that have too many files again, under ``root``.

    ``partition_col`` is the table's only partition column, a text.  Partitions
    that are compact already are not touched.  One whose files change meanwhile
    keeps its place, and a later run compacts it; an append that is still
    running when its partition moves would be missed, so compact hours that are
    no longer written to.  Returns a row for each partition as it was before:
    partition, n_rows, n_files, n_bytes, folder, and whether the table has
    ``moved`` away from that folder.
    """
    before = {r["partition"]: r for r in partition_files(spark, name, partition_col).collect()}  # a line per partition
    due = [(p, 1 + r["n_bytes"] // MERGED_BYTES) for p, r in before.items() if r["n_files"] > 1 + r["n_bytes"] // FILE_BYTES]
    moved = set()
    if due:
        folder = f"{root}/{uuid.uuid4().hex}"
        _write_merged(spark, name, partition_col, folder, due)
        now = {r["partition"]: r for r in partition_files(spark, name, partition_col).collect()}
        for new in sub_folders(spark, folder, 1):
            filed = unquote(new.rpartition("=")[2])
            partition = None if filed == "__HIVE_DEFAULT_PARTITION__" else filed
            if now.get(partition) == before[partition]:
                spark.sql(f"ALTER TABLE {name} PARTITION (`{partition_col}` = {sql_value(new.rpartition('/')[2])}) SET LOCATION '{new}'")
                moved.add(partition)
    return spark.createDataFrame([(*r, p in moved) for p, r in before.items()], PARTITION_FILES + ", moved boolean")


def _write_merged(spark: SparkSession, name: str, partition_col: str, folder: str, due: list[tuple[str | None, int]]) -> None:
    """Write the partitions ``due`` to ``folder``, each in at most the number of files beside it."""
    table, value = spark.table(name), F.col(partition_col)
    wanted = value.isin([p for p, _ in due if p is not None])
    if any(p is None for p, _ in due):
        wanted = F.coalesce(wanted, F.lit(False)) | value.isNull()
    files = F.broadcast(spark.createDataFrame(due, "_partition string, _files long"))  # a line per partition
    # A row's place in its file deals large partitions evenly, and alike when a task runs again.
    (table.where(wanted).select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place"))
     .join(files, value.eqNullSafe(F.col("_partition")))
     .repartition(partition_col, F.pmod("_place", "_files")).select(table.columns)
     .write.partitionBy(partition_col).parquet(folder))
