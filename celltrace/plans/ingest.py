"""Loading the raw tables into partitioned, catalogued tables.

Calls are stored partitioned by filing date and hour, events by filed hour,
so the hourly detection reads only its own partitions.  Inserts keep every
row: the call table's record key is not a uniqueness constraint.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace import schemas
from celltrace.operators.tables import declare_table, from_folder, list_partitions, read_table, write_table
from celltrace.session import table_location
from celltrace.sources import lake

CALL_TABLE = "sip_invite"
EVENT_TABLE = "network_events"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def ingest_call_table(calls: DataFrame, name: str = CALL_TABLE, path: str | None = None) -> DataFrame:
    """Replace the call table with ``calls``, partitioned by (part_date, part_hour), and publish it."""
    spark = calls.sparkSession
    return write_table(calls, name, path or table_location(spark, name),
                       list(schemas.CALL_TABLE.partition_by), schemas.CALL_COLUMNS)


def ingest_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw call records into the call table and return the table read back."""
    return ingest_call_table(lake.read_calls(spark, data_dir))


def partition_counts(spark: SparkSession, name: str) -> DataFrame:
    """The partitions the catalog publishes for a (part_date, part_hour) table, with stored rows.

    The partition list comes from the catalog; rows are counted in the table.
    A NULL value is published under the default-partition name and shown as NULL.
    """
    spec = spark.createDataFrame([(p,) for p in list_partitions(spark, name)], "partition string")
    part = F.col("partition")
    # The catalog escapes characters that paths cannot hold; a plus sign stands for itself.
    date = F.url_decode(F.replace(F.regexp_extract(part, r"part_date=([^/]*)", 1), F.lit("+"), F.lit("%2B")))
    hour = F.regexp_extract(part, r"part_hour=([^/]*)", 1)
    published = spec.withColumn("part_date", date).select(
        F.when(date != NULL_PARTITION, from_folder("part_date")).alias("part_date"),
        F.when(hour != NULL_PARTITION, hour.cast("long")).alias("part_hour"))
    counts = read_table(spark, name).groupBy("part_date", "part_hour").agg(F.count(F.lit(1)).alias("n_rows"))
    cond = (published["part_date"].eqNullSafe(counts["part_date"])
            & published["part_hour"].eqNullSafe(counts["part_hour"]))
    return (published.join(counts, cond, "left")
            .select(published["part_date"], published["part_hour"],
                    F.coalesce(counts["n_rows"], F.lit(0)).alias("n_rows")))


def register_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the calls and list the partitions the catalog publishes, with their row counts."""
    ingest_calls(spark, data_dir)
    return partition_counts(spark, CALL_TABLE)


def commit_time(now: datetime | None = None) -> str:
    """A commit instant as 17 digits, ``yyyyMMddHHmmssSSS`` in UTC."""
    now = now or datetime.now(timezone.utc)
    return now.strftime("%Y%m%d%H%M%S") + f"{now.microsecond // 1000:03d}"


def with_record_metadata(calls: DataFrame, instant: str | None = None) -> DataFrame:
    """Stamp call rows with record key, partition path and one commit time for the whole write."""
    instant = instant or commit_time()
    path = F.concat_ws("/", F.coalesce(F.col("part_date"), F.lit(NULL_PARTITION)),
                       F.coalesce(F.col("part_hour").cast("string"), F.lit(NULL_PARTITION)))
    return calls.select(*schemas.CALL_COLUMNS,
                        F.col("call_id").cast("string").alias("_record_key"),
                        path.alias("_partition_path"),
                        F.lit(instant).alias("_commit_time"))


def record_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call row with the metadata columns a keyed table stores beside it."""
    return with_record_metadata(lake.read_calls(spark, data_dir))


def write_stats(table: DataFrame) -> DataFrame:
    """Per (part_date, part_hour) of a freshly inserted table: rows, keys and bytes written."""
    files = (table.select("part_date", "part_hour", F.col("_metadata.file_path").alias("f"),
                          F.col("_metadata.file_size").alias("size"))
             .groupBy("part_date", "part_hour", "f").agg(F.first("size").alias("size"))
             .groupBy("part_date", "part_hour").agg(F.sum("size").cast("long").alias("bytes_written")))
    rows = table.groupBy("part_date", "part_hour").agg(
        F.count(F.lit(1)).alias("num_writes"), F.countDistinct("call_id").alias("distinct_keys"))
    same = (F.col("r.part_date").eqNullSafe(F.col("f.part_date"))
            & F.col("r.part_hour").eqNullSafe(F.col("f.part_hour")))
    return (rows.alias("r").join(files.alias("f"), same, "left")
            .select("r.part_date", "r.part_hour", "num_writes",
                    F.col("num_writes").alias("num_inserts"), F.lit(0).cast("long").alias("num_updates"),
                    "distinct_keys", "bytes_written"))


def ingest_write_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the calls and report what the insert wrote per partition."""
    ingest_calls(spark, data_dir)
    return write_stats(read_table(spark, CALL_TABLE))


def register_event_table(spark: SparkSession, data_dir: str, name: str = "ebs_raw") -> DataFrame:
    """Declare a typed catalog table over the event files where they lie, and read it by name."""
    return declare_table(spark, name, lake.table_path(data_dir, "ebs"), schemas.EVENTS)


def ingest_events(spark: SparkSession, data_dir: str, name: str = EVENT_TABLE) -> DataFrame:
    """Write the events partitioned by filed hour, publish them and read the table back."""
    events = lake.read_events(spark, data_dir)
    return write_table(events, name, table_location(spark, name), ["date_hour"], schemas.EVENT_COLUMNS)


# ------------------------------------------------------ expected-result SQL

PARTITION_ROW_COUNTS_SQL = """
SELECT part_date, part_hour, count(*) AS n_rows FROM sip_invite GROUP BY part_date, part_hour
"""

ALL_CALL_ROWS_SQL = "SELECT * FROM sip_invite"

ALL_EVENT_ROWS_SQL = "SELECT * FROM ebs"
