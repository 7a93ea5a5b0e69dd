"""The cell each subscriber was last seen in, kept up to date as network events arrive.

Each micro-batch is reduced to one row per number and written as a part of its
own; the published view takes the latest row of each number from all parts.
Every so many batches a part takes in those before it, so neither the work of a
batch nor that of a reader grows with the number of batches.  A part counts once
the log names it; a replayed batch writes its part again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from celltrace.functions.phones import normalize_phone
from celltrace.operators.commit_log import CommitLog

PART_LOG = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("path", T.StringType()), T.StructField("is_whole", T.BooleanType())])
LATEST = "SELECT number, max(struct(seen_time, eci)).eci AS eci, max(seen_time) AS seen_time FROM ({}) GROUP BY number"


def sightings(events: DataFrame) -> DataFrame:
    """Events with a number, a cell and a time, as number, eci and seen_time."""
    rows = events.select(normalize_phone("msisdn").alias("number"), "eci", F.col("event_time").alias("seen_time"))
    return rows.where("number IS NOT NULL AND eci IS NOT NULL AND seen_time IS NOT NULL")


def latest_of_each(rows: DataFrame) -> DataFrame:
    """One row per number: its latest sighting, of several at that time the one with the greatest cell."""
    return rows.groupBy("number").agg(F.max(F.struct("seen_time", "eci")).alias("_last")).select("number", "_last.eci", "_last.seen_time")


def _live_parts(log: CommitLog) -> list[str]:
    """Paths from the last part that holds everything on; few, as parts are taken in regularly."""
    parts = sorted(set(log.rows()))
    first = max((i for i, (_, _, is_whole) in enumerate(parts) if is_whole), default=0)
    return [path for _, path, _ in parts[first:]]


def publish_last_seen(spark: SparkSession, log: CommitLog, name: str) -> None:
    """Point the view ``name`` at the parts that count now; who reads the ones before goes on undisturbed."""
    parts = [f"SELECT * FROM parquet.`{path}`" for path in _live_parts(log)]
    nothing = "SELECT '' AS number, 0L AS eci, 0L AS seen_time WHERE false"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {LATEST.format(' UNION ALL '.join(parts or [nothing]))}")


def keep_last_seen(events: DataFrame, root: str, name: str, take_in_every: int = 20) -> DataFrame:
    """Keep the view ``name`` current while ``events`` arrive; returns it when the input is drained."""
    spark = events.sparkSession
    log = CommitLog(spark, f"{root}/parts", PART_LOG)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if any(b == batch_id for b, *_ in log.rows()):
            return
        rows, before = sightings(batch), _live_parts(log)
        is_whole = len(before) >= take_in_every
        if is_whole:
            rows = rows.unionByName(spark.read.parquet(*before))
        path = f"{root}/table/batch-{batch_id}"
        latest_of_each(rows).write.mode("overwrite").parquet(path)
        log.append([(batch_id, path, is_whole)])
        publish_last_seen(spark, log, name)

    events.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    publish_last_seen(spark, log, name)  # a stop may have come between log and view
    return spark.table(name)
