"""Iterative graph algorithms on DataFrames: connected components and PageRank.

Both iterate joins and aggregations over an edge list.  Each batch of
iterations ends with one small action (a convergence number) and a reliable
checkpoint in the session's shared checkpoint folder, which cuts the lineage
so plans stay short and a lost executor only recomputes from the last batch.
The driver only ever sees scalar convergence figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.session import ensure_checkpoint_dir, materialize, shuffle_partitions_for


def _undirected(edges: DataFrame, src: str, dst: str) -> DataFrame:
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
    return e.unionAll(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id", src: str = "src",
                         dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node id of its undirected component.

    Every node points to a label, at first itself.  In each round the least
    label seen across a node's edges is offered to the node and to the node it
    points to, so whole trees join at once; then every node takes the label of
    its label.  Labels only ever fall, and the rounds grow with the logarithm of
    the graph, not with its longest path.  It ends when no label changes.
    Every round is checkpointed; the driver only sees whether anything changed.
    Returns (node, component).
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    adj = materialize(_undirected(edges, src, dst))
    ids = nodes.select(F.col(node).alias("u")).distinct()
    labels = materialize(ids.unionByName(adj.select("u")).distinct().withColumn("label", F.col("u")))
    with shuffle_partitions_for(spark, labels.count() + adj.count()):
        labels = _lower_labels(adj, labels)
    return ids.join(labels, "u").select(F.col("u").alias(node), F.col("label").alias("component"))


def _lower_labels(adj: DataFrame, labels: DataFrame) -> DataFrame:
    while True:
        seen = (adj.join(labels.select(F.col("u").alias("v"), F.col("label").alias("offer")), "v")
                .groupBy("u").agg(F.min("offer").alias("offer")).join(labels, "u"))
        offers = (seen.select(F.explode(F.array("u", "label")).alias("u"), "offer")
                  .groupBy("u").agg(F.min("offer").alias("offer")))
        hooked = materialize(labels.join(offers, "u", "left")
                             .select("u", F.col("label").alias("old"), F.least("label", "offer").alias("label")))
        parents = hooked.select(F.col("u").alias("label"), F.col("label").alias("above"))
        lowered = materialize(hooked.join(parents, "label").select("u", "old", F.least("label", "above").alias("label")))
        labels = lowered.select("u", "label")
        if lowered.where("label < old").isEmpty():
            return labels


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tol: float = 1e-10, check_every: int = 5,
             max_iterations: int = 10000) -> DataFrame:
    """Weighted PageRank over the nodes that appear in ``edges``; ranks sum to 1.

    r(v) = (1 - d)/N + d * (sum over u->v of r(u) w(u,v)/W(u) + D/N), where D
    is the rank held by nodes without outgoing edges.  Every ``check_every``
    iterations the L1 change of the last iteration is measured, and
    iteration stops once it is below ``tol``; without that it is an error.
    Returns (node, rank).
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = materialize(edges.groupBy(F.col(src).alias("u"), F.col(dst).alias("v"))
                    .agg(F.sum(weight).cast("double").alias("w")))
    out_w = e.groupBy("u").agg(F.sum("w").alias("w_out"))
    trans = materialize(e.join(out_w, "u").select("u", "v", (F.col("w") / F.col("w_out")).alias("p")))
    nodes = materialize(
        e.select(F.col("u").alias("node")).unionAll(e.select(F.col("v").alias("node")))
        .distinct().join(out_w.select(F.col("u").alias("node"), F.lit(True).alias("has_out")), "node", "left")
        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out")))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node bigint, rank double")
    with shuffle_partitions_for(spark, n + trans.count()):
        return _iterate_pagerank(nodes, trans, n, damping, tol, check_every, max_iterations)


def _iterate_pagerank(nodes: DataFrame, trans: DataFrame, n: int, damping: float, tol: float,
                      check_every: int, max_iterations: int) -> DataFrame:
    ranks, delta = materialize(nodes.withColumn("rank", F.lit(1.0 / n))), None

    def step(r: DataFrame) -> DataFrame:
        contrib = (trans.join(r.select(F.col("node").alias("u"), "rank"), "u")
                   .groupBy(F.col("v").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        # The dangling mass is one number; it joins every node on a constant key.
        dangling = (r.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("D"))
                    .withColumn("_k", F.lit(0)))
        return (r.select("node", "has_out").join(contrib, "node", "left")
                .withColumn("_k", F.lit(0)).join(F.broadcast(dangling), "_k")
                .select("node", "has_out",
                        (F.lit((1 - damping) / n)
                         + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.col("D") / F.lit(n))).alias("rank")))
    # Each step reads the previous ranks twice, so every step is stored: the
    # next plan starts from stored ranks and never nests earlier iterations.
    for i in range(1, max_iterations + 1):
        nxt = materialize(step(ranks))
        if i % check_every == 0:
            delta = (nxt.join(ranks.select("node", F.col("rank").alias("old")), "node")
                     .agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0])
            if delta is None or delta < tol:
                return nxt.select("node", "rank")
        ranks = nxt
    raise RuntimeError(f"ranks still change by {delta} after {max_iterations} iterations")
