"""Keeping the user table current from incoming user changes.

The stored table is never modified in place: each merge writes a new version
of the table to its own folder and then points the catalog entry at it, so a
reader never sees a half-written table and an interrupted merge leaves the
last good version in place.  Versions are recorded in a commit log, which is
what lets batch-by-batch application resume after a stop.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from celltrace import schemas
from celltrace.operators import upsert as ups
from celltrace.operators.commit_log import CommitLog
from celltrace.operators.ordered import next_row
from celltrace.operators.tables import declare_table, sub_folders, write_table
from celltrace.session import state_location, table_location
from celltrace.sources import lake

USER_TABLE = "users"
VERSION_LOG = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("path", T.StringType())])


def publish_version(spark: SparkSession, merged: DataFrame, name: str, path: str) -> DataFrame:
    """Write a table version to ``path`` and point the catalog entry ``name`` at it."""
    merged.select(*schemas.USER_COLUMNS).write.mode("overwrite").parquet(path)
    return declare_table(spark, name, path, schemas.USERS)


def upsert_users(spark: SparkSession, data_dir: str, incoming_wins: bool = False,
                 name: str = USER_TABLE) -> DataFrame:
    """Merge every incoming change into the stored users in one pass and publish the result.

    Each merge writes a folder of its own and repoints the table afterwards, so
    a merge that fails leaves the published version readable.
    """
    merged = ups.upsert(lake.read_users(spark, data_dir), lake.read_user_updates(spark, data_dir),
                        incoming_wins=incoming_wins, columns=schemas.USER_COLUMNS)
    suffix = "incoming_wins" if incoming_wins else "latest"
    return publish_version(spark, merged, f"{name}_{suffix}",
                           f"{table_location(spark, name)}/{suffix}-{uuid.uuid4().hex}")


def upsert_users_incoming_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``upsert_users``, but any accepted incoming version replaces the stored row."""
    return upsert_users(spark, data_dir, incoming_wins=True)


def upsert_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys inserted, updated, unchanged and incoming rows rejected by the single merge."""
    return ups.upsert_stats(lake.read_users(spark, data_dir), lake.read_user_updates(spark, data_dir))


def apply_batches(stored: DataFrame, updates: DataFrame, root: str, name: str,
                  max_batches: int | None = None) -> DataFrame:
    """Apply update batches in ascending ``batch_id``, one merge and one version per batch.

    Resumes after the last batch recorded in the log under ``root``; an
    applied batch is never applied again.  ``max_batches`` limits how many
    batches this call applies (to stop early on purpose).
    """
    spark = stored.sparkSession
    log = CommitLog(spark, f"{root}/_versions", VERSION_LOG)
    done = log.rows()
    last = max((b for b, _ in done), default=None)
    current = (spark.read.schema(schemas.USERS).parquet(max(done)[1]) if done else stored)
    # The batch ids are the units of work: a short list, read once.
    pending = [r[0] for r in updates.select("batch_id").distinct().orderBy("batch_id").collect()
               if r[0] is not None and (last is None or r[0] > last)]
    if max_batches is not None:
        pending = pending[:max_batches]
    for b in pending:
        path = f"{root}/batch={b}"
        merged = ups.upsert(current, updates.where(F.col("batch_id") == b), columns=schemas.USER_COLUMNS)
        merged.write.mode("overwrite").parquet(path)
        log.append([(b, path)])
        current = spark.read.schema(schemas.USERS).parquet(path)
    latest = log.rows()
    if latest:
        return declare_table(spark, name, max(latest)[1], schemas.USERS)
    return stored.select(*schemas.USER_COLUMNS)


def upsert_users_batches(spark: SparkSession, data_dir: str, name: str = "users_by_batch") -> DataFrame:
    """Apply the incoming batches one after another, resuming at the first unapplied batch."""
    return apply_batches(lake.read_users(spark, data_dir), lake.read_user_updates(spark, data_dir),
                         state_location(spark, name, data_dir), name)


# --------------------------------------------------- merging into the table as it stands

LIVE_COLUMNS = [*schemas.USER_COLUMNS, "written_run"]
LIVE_SCHEMA = T.StructType([*schemas.USERS.fields, T.StructField("written_run", T.IntegerType()), T.StructField("bucket", T.IntegerType())])
BUCKETS = 64


def _bucket() -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(BUCKETS)).cast("int").alias("bucket")


def _current_folders(spark: SparkSession, version: str) -> dict[int, str]:
    rows = spark.sql(f"SHOW PARTITIONS {version}").collect()
    buckets = [int(r[0].partition("=")[2]) for r in rows]
    return {b: next(r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {version} PARTITION (bucket = {b})").collect() if r["col_name"] == "Location")
            for b in buckets}


def _publish_buckets(rows: DataFrame, name: str, root: str, kept: dict[int, str]) -> None:
    """Write ``rows`` by bucket and point the view ``name`` at a table of these and the ``kept`` buckets.

    The view changes in one step after all is written, so a run that fails leaves
    readers with the version before.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex
    rows.select(*LIVE_COLUMNS, _bucket()).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{root}/{run}")
    written = {int(f.rpartition("=")[2]): f for f in sub_folders(spark, f"{root}/{run}", 1)}
    version = f"{name}_{run}"
    declare_table(spark, version, f"{root}/{run}.none", LIVE_SCHEMA, ["bucket"])
    for b, folder in (kept | written).items():
        spark.sql(f"ALTER TABLE {version} ADD PARTITION (bucket = {b}) LOCATION '{folder}'")
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('version' = '{version}') AS SELECT * FROM {version}")


def merge_delivery(incoming: DataFrame, run: int, name: str, root: str, first: DataFrame | None = None) -> DataFrame:
    """Merge a delivery of user changes into the table that ``name`` stands for now; returns the new table.

    Without such a table, one is made from ``first``.  Only buckets that hold users
    of the delivery are read and written again.  ``written_run`` tells which run
    wrote a row last, 0 being the start.
    """
    spark = incoming.sparkSession
    if not spark.catalog.tableExists(name):
        _publish_buckets(first.withColumn("written_run", F.lit(0)), name, root, {})
    version = next(r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect() if r["key"] == "version")
    changes = ups.accepted(incoming).withColumn("written_run", F.lit(run))
    touched = [r[0] for r in changes.select(_bucket()).distinct().collect()]  # a short list, however many users
    if touched:
        merged = ups.upsert(spark.table(version).where(F.col("bucket").isin(touched)), changes, columns=LIVE_COLUMNS)
        _publish_buckets(merged, name, root, {b: f for b, f in _current_folders(spark, version).items() if b not in touched})
    return spark.table(name).select(*LIVE_COLUMNS)


def upsert_users_live(spark: SparkSession, data_dir: str, first_run_to: int = 9, name: str = "users_live") -> DataFrame:
    """Merge two deliveries, batches up to ``first_run_to`` and the rest, each into the table as the run before left it."""
    updates, stored = lake.read_user_updates(spark, data_dir), lake.read_users(spark, data_dir)
    name = f"{name}_{uuid.uuid4().hex}"  # the story starts anew with each call
    root = table_location(spark, name)
    merge_delivery(updates.where(F.col("batch_id") <= first_run_to), 1, name, root, stored)
    return merge_delivery(updates.where(F.col("batch_id") > first_run_to), 2, name, root)


# ------------------------------------------------------------------------- history

DAY_MS = 86_400_000


def versions_of(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Every version of every user with the time it was valid: user_id, valid_from, valid_to, name, email.

    Versions go by their stamps alone, so a late one takes its place between those
    that came before it.  Of rows with one stamp an incoming one counts, of the
    latest batch.  A stored row without a stamp is the oldest.
    """
    rows = (stored.select("user_id", "ts", F.lit(0).alias("in"), F.lit(None).cast("long").alias("batch"), "name", "email")
            .unionByName(ups.accepted(incoming).select("user_id", "ts", F.lit(1).alias("in"), F.col("batch_id").alias("batch"), "name", "email")))
    oldest = -(1 << 62)  # before all stamps
    each = (rows.groupBy("user_id", F.coalesce("ts", F.lit(oldest)).alias("ts")).agg(F.max(F.struct("in", "batch", "name", "email")).alias("v")))
    return (next_row(each, "user_id", "ts", "user_id", ["ts"], "next", bucket=DAY_MS)
            .select("user_id", F.when(F.col("ts") != oldest, F.col("ts")).alias("valid_from"), F.col("next.ts").alias("valid_to"), "v.name", "v.email"))


def user_history(spark: SparkSession, data_dir: str, name: str = "user_history") -> DataFrame:
    """Write every version of every user as a catalogued table, for reports as of a past moment."""
    return write_table(versions_of(lake.read_users(spark, data_dir), lake.read_user_updates(spark, data_dir)), name, table_location(spark, name))


# ------------------------------------------------------ expected-result SQL

LATEST_USER_VERSION_SQL = """
WITH cand AS (
  SELECT user_id, name, email, ts, 0 AS inc, CAST(NULL AS BIGINT) AS batch FROM user_profiles
  UNION ALL
  SELECT user_id, name, email, ts, 1, batch_id FROM user_updates WHERE ts IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
    ORDER BY ts DESC NULLS LAST, inc DESC, batch DESC NULLS LAST, name DESC NULLS LAST,
             email DESC NULLS LAST) AS rn
  FROM cand
)
SELECT user_id, name, email, ts FROM ranked WHERE rn = 1
"""

INCOMING_WINS_USER_VERSION_SQL = """
WITH cand AS (
  SELECT user_id, name, email, ts, 0 AS inc, CAST(NULL AS BIGINT) AS batch FROM user_profiles
  UNION ALL
  SELECT user_id, name, email, ts, 1, batch_id FROM user_updates WHERE ts IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
    ORDER BY inc DESC, ts DESC NULLS LAST, batch DESC NULLS LAST, name DESC NULLS LAST,
             email DESC NULLS LAST) AS rn
  FROM cand
)
SELECT user_id, name, email, ts FROM ranked WHERE rn = 1
"""

UPSERT_STATS_SQL = """
WITH cand AS (
  SELECT user_id, ts, 0 AS inc, CAST(NULL AS BIGINT) AS batch FROM user_profiles
  UNION ALL
  SELECT user_id, ts, 1, batch_id FROM user_updates WHERE ts IS NOT NULL
), win AS (
  SELECT user_id, arg_max(inc, (coalesce(ts, -9223372036854775808), inc, coalesce(batch, -1))) AS inc
  FROM cand GROUP BY user_id
), stored AS (SELECT DISTINCT user_id FROM user_profiles)
SELECT
  CAST(count(*) FILTER (WHERE s.user_id IS NULL) AS BIGINT) AS num_inserts,
  CAST(count(*) FILTER (WHERE s.user_id IS NOT NULL AND w.inc = 1) AS BIGINT) AS num_updates,
  CAST(count(*) FILTER (WHERE s.user_id IS NOT NULL AND w.inc = 0) AS BIGINT) AS num_unchanged,
  (SELECT CAST(count(*) AS BIGINT) FROM user_updates WHERE ts IS NULL) AS num_rejected,
  (SELECT CAST(count(*) AS BIGINT) FROM user_updates) AS num_incoming
FROM win w LEFT JOIN stored s USING (user_id)
"""

USER_HISTORY_SQL = """
WITH r AS (
  SELECT user_id, ts, 0 AS inc, CAST(NULL AS BIGINT) AS batch, name, email FROM user_profiles
  UNION ALL
  SELECT user_id, ts, 1, batch_id, name, email FROM user_updates WHERE ts IS NOT NULL
), v AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ts ORDER BY inc DESC, batch DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST) AS rn FROM r
)
SELECT user_id, ts AS valid_from, lead(ts) OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST) AS valid_to, name, email FROM v WHERE rn = 1
"""

LIVE_USERS_SQL = """
WITH r AS (
  SELECT user_id, ts, 0 AS run, CAST(NULL AS BIGINT) AS batch, name, email FROM user_profiles
  UNION ALL
  SELECT user_id, ts, CASE WHEN batch_id <= 9 THEN 1 ELSE 2 END, batch_id, name, email FROM user_updates WHERE ts IS NOT NULL
), v AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
    ORDER BY ts DESC NULLS LAST, run DESC, batch DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST) AS rn FROM r
)
SELECT user_id, name, email, ts, CAST(run AS INTEGER) AS written_run FROM v WHERE rn = 1
"""
