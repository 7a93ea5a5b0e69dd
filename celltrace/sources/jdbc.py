"""Reading calls and events from a remote SQL source over JDBC.

The source table is read with Spark's JDBC reader, and the slice the
detection needs is stated as ordinary column predicates and a projection.
Spark pushes both to the remote engine, so only the requested hour and
columns travel.  Events can be read in parallel ranges of ``event_time``:
each task then runs its own range query.  The bounds only decide the split;
every row is still read, since the first and last ranges are open-ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celltrace.sources import scans


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A JDBC-backed DataFrame over ``table`` (a name or a parenthesised subquery with an alias)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def jdbc_calls_partition(spark: SparkSession, url: str, table: str, date: str, hour: int,
                         properties: dict[str, str] | None = None) -> DataFrame:
    """The detection's six call columns for one filing date and hour, filtered at the source."""
    return scans.scan_calls_partition(read_jdbc(spark, url, table, properties), date, hour)


def jdbc_event_hour(spark: SparkSession, url: str, table: str, date_hour: str,
                    properties: dict[str, str] | None = None, time_bounds: tuple[int, int] | None = None,
                    num_partitions: int = 1) -> DataFrame:
    """The detection's five event columns for one filed hour, optionally in parallel time ranges."""
    if time_bounds is not None and num_partitions > 1:
        df = read_jdbc(spark, url, table, properties, "event_time", time_bounds[0], time_bounds[1],
                       num_partitions)
    else:
        df = read_jdbc(spark, url, table, properties)
    return scans.scan_event_hour(df, date_hour)
