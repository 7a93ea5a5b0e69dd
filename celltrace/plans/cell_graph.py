"""The cell neighbour graph from detected call paths: areas and traffic ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace.operators.graph import connected_components, pagerank
from celltrace.plans.call_analytics import cell_changes, handover_edges, path_rows
from celltrace.session import materialize
from celltrace.sources import lake


def cell_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected areas of cells linked by observed handovers, labelled by their smallest cell."""
    # Every cell of a path is stored with the one before it, so the detection runs once.
    steps = materialize(cell_changes(path_rows(lake.read_calls(spark, data_dir), lake.read_events(spark, data_dir))).select("eci", "prev_eci").distinct())
    return connected_components(steps.select("eci"), steps.where("prev_eci IS NOT NULL"), node="eci", src="prev_eci", dst="eci")


def cell_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of cells over handover counts, damping 0.85."""
    return (pagerank(handover_edges(spark, data_dir), src="from_eci", dst="to_eci", weight="n_transitions")
            .select(F.col("node").alias("eci"), F.col("rank").cast("double").alias("rank")))
