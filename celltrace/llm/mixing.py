"""Mix sources to target weights by whole documents, with exact subset sums.

Every source gets a share of the corpus size.  Whole passes over a source cover
most of its share; what remains is a budget smaller than the source, which a
bounded knapsack fills: documents are counted by their exact length, and the
dynamic programme decides how many of each length to take.  Which ones is then
settled by a seeded hash, so reruns agree.

Only counts meet in one place: one row per source for the targets, one row per
distinct length of a source for the knapsack.  Documents are ranked inside hash
buckets of bounded size, so a source or a length that holds a third of all rows
is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltrace.llm.corpus import WORD, read_table, stored

MAX_PASSES = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(source_sizes: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Share the total size over the sources by weight, none above ``max_passes`` times its size.

    ``source_sizes`` has one row per source: source, source_size.  Sources in
    code-point order (null last) weigh 1, 2, 3, 1, 2, 3, ...  What a full source
    cannot take goes to the others by weight, which makes every target
    min(limit, level * weight) for one common level.  With the sources sorted by
    limit / weight, the level is the largest of (total - limits of the first k)
    / (weights of the rest) over k.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    filled_first = everything.orderBy(F.col("_limit") / F.col("_weight"), "_weight", F.col("source").asc_nulls_last())
    before = filled_first.rowsBetween(Window.unboundedPreceding, -1)
    return (
        source_sizes
        .withColumn("_weight", ((F.row_number().over(by_name) - 1) % 3 + 1).cast("double"))
        .withColumn("_limit", F.col("source_size") * F.lit(float(max_passes)))
        .withColumn("_level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
                    / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))))
        .withColumn("target", F.least("_limit", F.max("_level").over(everything) * F.col("_weight")))
        .select("source", "source_size", "target"))


def fill_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, exact_below: int = 65_536) -> np.ndarray:
    """How many documents of each size to take so that their sum comes closest to ``budget`` from below.

    Far from the budget, each size gives its proportional share, then the
    largest sizes fill up.  The last ``exact_below`` (plus at most one document)
    are solved exactly: a bounded knapsack over reachable sums, kept as the bits
    of one integer.
    """
    order = np.argsort(sizes)
    sizes, counts = sizes[order].astype(object), counts[order].astype(object)
    total = int((sizes * counts).sum())
    taken = [int(c) * budget // total if total else 0 for c in counts]
    rest = budget - sum(int(s) * t for s, t in zip(sizes, taken))
    for i in range(len(sizes) - 1, -1, -1):
        more = min(counts[i] - taken[i], max(0, (rest - exact_below) // sizes[i]))
        taken[i] += more
        rest -= more * sizes[i]
    reachable, steps, within = 1, [], (1 << (rest + 1)) - 1
    for i, size in enumerate(sizes):
        left, group = min(counts[i] - taken[i], rest // size), 1
        while left > 0 and not reachable >> rest & 1:
            n = min(group, left)
            steps.append((i, n, reachable))
            reachable |= reachable << (n * size) & within
            left, group = left - n, group * 2
    at = reachable.bit_length() - 1
    for i, n, earlier in reversed(steps):
        if not earlier >> at & 1:
            taken[i] += n
            at -= n * sizes[i]
    out = np.zeros(len(taken), dtype=np.int64)
    out[order] = taken
    return out


def _fill_source(rows: pd.DataFrame) -> pd.DataFrame:
    size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    passes = min(MAX_PASSES, int(target // size))
    budget = min(int(round(target)) - passes * size, size) if passes < MAX_PASSES else 0
    rows["passes"] = passes
    rows["extra"] = fill_budget(rows["size"].to_numpy(), rows["n"].to_numpy(), max(0, budget))
    return rows[["key", "size", "source_size", "target", "passes", "extra"]]


def mix(rows: DataFrame, seed: str = "mix", rows_per_bucket: int = 50_000) -> DataFrame:
    """Decide how often the mix takes each row.

    ``rows`` has doc_id, source, size (long) and any columns beside them.
    Returns its columns plus source_size, target (of the row's source) and
    copies (0 to 3).  Rows of size 0 take no part: copies is 0.  Repeated rows
    count each for themselves.  Columns of those three names in ``rows`` are
    not allowed.
    """
    buckets = 1 + rows.count() // rows_per_bucket
    pick = F.xxhash64(F.lit(seed), F.col("doc_id"))
    # The key is never null, so sources without a name join like any other.
    keyed = (rows.withColumn("_key", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")))
             .withColumn("_pick", pick).withColumn("_bucket", F.pmod(F.xxhash64(F.lit(seed), F.lit(1), "doc_id"), F.lit(buckets))))
    cells = stored(keyed.groupBy(F.col("_key").alias("key"), "source", "size", F.col("_bucket").alias("bucket"))
                   .agg(F.count(F.lit(1)).alias("n")), "mix-cells")
    sources = cells.groupBy("key", "source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = stored(source_targets(sources.select("source", "source_size")), "mix-targets").withColumn(
        "key", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))).drop("source")
    lengths = cells.where("size > 0").groupBy("key", "size").agg(F.sum("n").alias("n"))
    chosen = (lengths.join(targets, "key").groupBy("key").applyInPandas(
        _fill_source, "key string, size long, source_size long, target double, passes int, extra long"))
    earlier = Window.partitionBy("key", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    quotas = (cells.where("size > 0").withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .join(chosen.select("key", "size", "passes", "extra"), ["key", "size"])
              .select(F.col("key").alias("_key"), F.col("size").alias("_size"), F.col("bucket").alias("_bucket"), "passes",
                      (F.col("extra") - F.col("before")).alias("quota")))
    turn = F.row_number().over(Window.partitionBy("_key", "size", "_bucket").orderBy("_pick"))
    return (keyed.withColumn("_turn", turn)
            .join(quotas.withColumnRenamed("_size", "size"), ["_key", "size", "_bucket"], "left")
            .join(targets.withColumnRenamed("key", "_key"), "_key")
            .withColumn("copies", F.coalesce(F.col("passes") + (F.col("_turn") <= F.col("quota")).cast("int"), F.lit(0)))
            .select(*rows.columns, "source_size", "target", "copies"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of each document, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    return mix(sized).select("doc_id", "source", "size", "source_size", "target",
                             (F.col("size") * F.col("copies")).alias("taken"))


def mixed_corpus(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as the mix takes it, with its own columns.

    Documents without words stay out, as they add nothing to any source.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("document"))
    return mix(rows).where("copies > 0").select(
        F.explode(F.array_repeat("document", F.col("copies"))).alias("document")).select("document.*")
