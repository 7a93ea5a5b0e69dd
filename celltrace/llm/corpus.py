"""What the corpus jobs share: reading their tables, storing intermediate rows, word patterns."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltrace.session import work_root

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_location(spark: SparkSession, label: str) -> str:
    """A folder of this run alone, in the working folder that the whole cluster shares."""
    return f"{work_root(spark)}/corpus/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write rows as Parquet in the shared working folder and read them back.

    Later steps then start from files that survive the loss of any executor,
    and a plan that uses the rows several times computes them once.
    """
    path = new_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, by: str, order: list[str]) -> DataFrame:
    """``df`` with ``place``, counted from 0 in each group of ``by``, and ``members``, the group's size.

    A group may hold any share of the rows: they are dealt into sorted ranges and
    counted there, and a line for each group and range tells how many come
    before.  ``by`` must not be null; rows equal in ``order`` take any order.
    """
    ranged = stored(df.repartitionByRange(by, *order).sortWithinPartitions(by, *order).withColumn("_row", F.monotonically_increasing_id()), "ranges")
    # The identifier holds the range above its 33 bits for the row.
    within, dealt = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)), F.shiftright("_row", 33)
    parts = ranged.groupBy(F.col(by).alias("_by"), dealt.alias("_range")).agg(F.min(within).alias("_first"), F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy("_by")
    earlier = F.sum("_n").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("_by", "_range", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(group).alias("members"))
    return (ranged.join(parts, (F.col(by) == F.col("_by")) & (dealt == F.col("_range")))
            .select(*df.columns, (within + F.col("_shift")).alias("place"), "members"))
