"""Merging user changes into the user table as they arrive.

Each micro-batch is merged with the upsert rule into the current version and
written as a new version folder named by the stream's batch id; the version
is then recorded in a commit log.  A batch replayed after a stop rewrites its
own folder and is recorded once, and because the merge rule is idempotent
(re-applying rows changes nothing) the final table equals one merge of all
changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celltrace import schemas
from celltrace.operators import upsert as ups
from celltrace.operators.commit_log import CommitLog
from celltrace.operators.tables import declare_table
from celltrace.plans.users import VERSION_LOG
from celltrace.streaming.events import file_stream


def update_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """User-change files under ``source`` read as a stream with the declared schema."""
    return file_stream(spark, source, schemas.USER_UPDATES, max_files_per_trigger)


def merge_update_stream(updates: DataFrame, stored: DataFrame, root: str, name: str,
                        checkpoint: str) -> DataFrame:
    """Merge a stream of user changes into ``stored``; returns the current table when drained."""
    spark = updates.sparkSession
    log = CommitLog(spark, f"{root}/_versions", VERSION_LOG)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        done = log.rows()
        if any(b == batch_id for b, _ in done):
            return
        current = spark.read.schema(schemas.USERS).parquet(max(done)[1]) if done else stored
        path = f"{root}/epoch={batch_id:012d}"
        ups.upsert(current, batch, columns=schemas.USER_COLUMNS).write.mode("overwrite").parquet(path)
        log.append([(batch_id, path)])

    query = (updates.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    latest = log.rows()
    if not latest:
        return stored.select(*schemas.USER_COLUMNS)
    return declare_table(spark, name, max(latest)[1], schemas.USERS)
