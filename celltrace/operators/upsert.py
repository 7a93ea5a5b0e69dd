"""Keyed upsert of a stored table with incoming versions.

The winner per key is found with one aggregation, ``max`` over a struct whose
leading fields encode the precedence rule.  That is a partial-then-final hash
aggregation: a key with a huge number of incoming versions is reduced in
every task before the shuffle, and no key's versions are ever gathered in one
place.  Remaining fields break ties deterministically, so reruns and
re-applied batches give the same table.

Default rule: the greatest version stamp wins; on a tie an incoming row beats
the stored one and a later batch beats an earlier one.  With
``incoming_wins`` any accepted incoming row beats the stored row, and among
incoming rows the same order applies.  Incoming rows without a version stamp
are rejected; a stored row without one loses to any incoming row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accepted(incoming: DataFrame, order_by: str = "ts") -> DataFrame:
    """Incoming rows that carry a version stamp."""
    return incoming.where(F.col(order_by).isNotNull())


def rejected(incoming: DataFrame, order_by: str = "ts") -> DataFrame:
    """Incoming rows without a version stamp."""
    return incoming.where(F.col(order_by).isNull())


def _candidates(stored: DataFrame, incoming: DataFrame, columns: Sequence[str], order_by: str,
                batch_col: str | None) -> DataFrame:
    batch = F.col(batch_col).cast("long") if batch_col else F.lit(0).cast("long")
    s = stored.select(*columns, F.lit(0).alias("_incoming"), F.lit(None).cast("long").alias("_batch"))
    i = accepted(incoming, order_by).select(*columns, F.lit(1).alias("_incoming"), batch.alias("_batch"))
    return s.unionByName(i)


def upsert(stored: DataFrame, incoming: DataFrame, key: str = "user_id", order_by: str = "ts",
           batch_col: str | None = "batch_id", incoming_wins: bool = False,
           columns: Sequence[str] | None = None, with_source: bool = False) -> DataFrame:
    """Merge ``incoming`` into ``stored``: one row per key, chosen by the precedence rule.

    ``with_source`` adds ``_incoming`` (1 when the winner came from the
    incoming rows), for change statistics.
    """
    cols = list(columns or stored.columns)
    rest = [c for c in cols if c not in (key, order_by)]
    cand = _candidates(stored, incoming, cols, order_by, batch_col)
    precedence = ([F.col(order_by), F.col("_incoming"), F.col("_batch")] if not incoming_wins
                  else [F.col("_incoming"), F.col(order_by), F.col("_batch")])
    best = cand.groupBy(key).agg(F.max(F.struct(
        *[p.alias(f"_p{i}") for i, p in enumerate(precedence)],
        *[F.col(c) for c in rest], F.col(order_by).alias("_v"), F.col("_incoming").alias("_src"))).alias("_w"))
    out = [F.col(key)] + [F.col(f"_w.{c}").alias(c) if c != order_by else F.col("_w._v").alias(c)
                          for c in cols if c != key]
    if with_source:
        out.append(F.col("_w._src").alias("_incoming"))
    return best.select(*out).select(*cols, *(["_incoming"] if with_source else []))


def upsert_stats(stored: DataFrame, incoming: DataFrame, key: str = "user_id", order_by: str = "ts",
                 batch_col: str | None = "batch_id", incoming_wins: bool = False) -> DataFrame:
    """Keys inserted, updated and unchanged by a merge, and incoming rows rejected and seen."""
    merged = upsert(stored, incoming, key, order_by, batch_col, incoming_wins, with_source=True)
    known = stored.select(key).distinct().withColumn("_known", F.lit(1))
    changes = (merged.join(known, key, "left")
               .agg(F.sum(F.when(F.col("_known").isNull(), 1).otherwise(0)).cast("long").alias("num_inserts"),
                    F.sum(F.when(F.col("_known").isNotNull() & (F.col("_incoming") == 1), 1).otherwise(0))
                    .cast("long").alias("num_updates"),
                    F.sum(F.when(F.col("_known").isNotNull() & (F.col("_incoming") == 0), 1).otherwise(0))
                    .cast("long").alias("num_unchanged"))
               .withColumn("_k", F.lit(0)))
    seen = (incoming.agg(F.sum(F.when(F.col(order_by).isNull(), 1).otherwise(0)).cast("long").alias("num_rejected"),
                         F.count(F.lit(1)).alias("num_incoming"))
            .withColumn("_k", F.lit(0)))
    # Both sides are single-row aggregates, joined on a constant key.
    return (changes.join(seen, "_k")
            .select(F.coalesce("num_inserts", F.lit(0)).cast("long").alias("num_inserts"),
                    F.coalesce("num_updates", F.lit(0)).cast("long").alias("num_updates"),
                    F.coalesce("num_unchanged", F.lit(0)).cast("long").alias("num_unchanged"),
                    F.coalesce("num_rejected", F.lit(0)).cast("long").alias("num_rejected"),
                    "num_incoming"))
