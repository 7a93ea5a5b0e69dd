"""Cheap approximate statistics for the whole event and call history.

* Distinct subscribers per cell and day: 64-bit fingerprints of the phone,
  de-duplicated map-side and counted per (cell, day).  Cells see few
  subscribers a day, so a dense HyperLogLog sketch per group (16K registers
  for 1% error) costs far more memory and time than the few distinct
  fingerprints it would summarise; the fingerprint count is exact up to
  64-bit hash collisions.  ``method="hll"`` uses HyperLogLog++ instead, for
  groups with very many subscribers.
* Call duration quantiles: Greenwald-Khanna style summaries
  (``percentile_approx``) with a relative rank error of 1/accuracy.
* Heavy subscribers: Spark's frequent-items sketch finds a short candidate
  list in one pass; one more aggregation counts just those candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltrace.functions.clock import utc_day
from celltrace.plans.activity import direction
from celltrace.sources import lake


def distinct_subscribers_per_cell_approx(spark: SparkSession, data_dir: str, method: str = "fingerprint",
                                         relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct subscribers per (cell, UTC day)."""
    ev = (lake.read_events(spark, data_dir)
          .where(F.col("eci").isNotNull() & F.col("msisdn").isNotNull() & F.col("event_time").isNotNull())
          .select("eci", utc_day("event_time").alias("day"), "msisdn"))
    if method == "hll":
        return (ev.groupBy("eci", "day")
                .agg(F.approx_count_distinct("msisdn", relative_sd).cast("long").alias("n_subscribers_est")))
    prints = ev.select("eci", "day", F.xxhash64("msisdn").alias("fp")).distinct()
    return prints.groupBy("eci", "day").agg(F.count(F.lit(1)).alias("n_subscribers_est"))


def call_duration_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of answered call duration per direction."""
    calls = (lake.read_calls(spark, data_dir).distinct()
             .where((F.col("call_state") == "SUCCESS") & F.col("answer_ts").isNotNull()
                    & F.col("end_call_ts").isNotNull() & (F.col("end_call_ts") >= F.col("answer_ts"))))
    dur = F.col("end_call_ts") - F.col("answer_ts")
    q = F.percentile_approx(dur, [0.5, 0.9, 0.99], accuracy)
    return (calls.groupBy(direction().alias("direction"))
            .agg(F.count(F.lit(1)).alias("n_calls"), q.alias("_q"))
            .select("direction", "n_calls", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99")))


def heavy_subscribers_approx(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Subscribers with at least ``share`` of all events.

    Candidates come from Spark's frequent-items sketch (Karp, Schenker and
    Papadimitriou), which keeps at most 1/support counters per task and
    reports every item above the support, plus possibly some below it.
    The support is set a little under ``share``, so no heavy subscriber is
    missed.  A second pass counts only those few candidates, exactly, and
    the total in the same aggregation, so the estimates carry no error.
    """
    ev = lake.read_events(spark, data_dir).where(F.col("msisdn").isNotNull())
    # At most 1/support phone numbers: a short list, whatever the data size.
    candidates = ev.stat.freqItems(["msisdn"], share * 0.9).first()[0] or []
    counts = (ev.select(F.when(F.col("msisdn").isin(candidates), F.col("msisdn")).alias("msisdn"))
              .groupBy("msisdn").agg(F.count(F.lit(1)).alias("n")))
    # One row per candidate plus one for all others: the total needs no second scan.
    total = F.sum("n").over(Window.partitionBy())
    return (counts.withColumn("M", total)
            .where(F.col("msisdn").isNotNull() & (F.col("n") >= F.lit(share) * F.col("M")))
            .select("msisdn", F.col("n").cast("long").alias("n_events_est")))
