"""Equi-joins with a time-range residual, binned so a hot key does not pile up.

Spark plans ``key = key AND t BETWEEN lo AND hi`` as a sort-merge join on the
key with the range as a filter, so every pair of rows sharing a key is
compared.  One subscriber may send a large share of all events; its rows would
then land in one task and be compared with every call of that subscriber.

Both joins here add a time bin to the equi-key: each right row falls in
exactly one bin ``floor(time / bin_size)`` and each left range is exploded
over the bins it covers.  A (left, right) pair therefore meets in exactly one
bin, so no deduplication is needed, and a hot key's rows spread over as many
join partitions as it has bins.  Adaptive execution can still split a skewed
bin further.  NULL keys, anchors, bounds and times never match, and an
inverted range (lo > hi) matches nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrace.functions.clock import floor_div

BIN_COLUMN = "_time_bin"
PART_COLUMN = "_part"
#: How many bins of one level make one of the next.
WIDER = 64


def _small_bins(lo: Column, hi: Column, bin_size: int) -> Column:
    """Every bin that a non-inverted range [lo, hi] touches (NULL for NULL or inverted ranges)."""
    return F.when(lo <= hi, F.sequence(floor_div(lo, bin_size), floor_div(hi, bin_size)))


def levels_for(left: DataFrame, lo: Column, hi: Column, bin_size: int) -> int:
    """How many bin sizes the longest range of ``left`` needs, so that no range covers more than a few hundred bins."""
    longest = left.agg(F.max(F.when(lo <= hi, floor_div(hi, bin_size) - floor_div(lo, bin_size)))).first()[0] or 0
    levels = 1
    while longest > 2 * WIDER:
        longest, levels = longest // WIDER, levels + 1
    return levels


def _bins(lo: Column, hi: Column, bin_size: int, levels: int = 1) -> Column:
    """Bins (level, bin) that make up a non-inverted range [lo, hi] (NULL for NULL or inverted ranges).

    Bins of each level are ``WIDER`` times as long as those of the one below.  The
    ends of a range take small bins, its middle takes the largest that fit.
    """
    def run(level: int, first: Column, last: Column) -> Column:
        bins = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(bins, lambda b: F.struct(F.lit(level).alias("level"), b.alias("bin")))

    def inside(level: int) -> tuple[Column, Column]:
        """First and last bin of a level that lie wholly inside the range (none: the first is after the last)."""
        wide = WIDER ** level
        return floor_div(floor_div(lo, bin_size) + (wide - 1), wide), floor_div(floor_div(hi, bin_size) + 1, wide) - 1

    parts = []
    for level in range(levels - 1):
        (first, last), (up_first, up_last) = inside(level), inside(level + 1)
        middle = up_first <= up_last
        parts += [run(level, first, F.when(middle, up_first * WIDER - 1).otherwise(last)),
                  run(level, F.when(middle, (up_last + 1) * WIDER).otherwise(last + 1), last)]
    parts.append(run(levels - 1, *inside(levels - 1)))
    return F.when(lo <= hi, F.concat(*parts))


def range_join(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]], lo: Column,
               hi: Column, time: str, bin_size: int, how: str = "inner", levels: int = 1, deal: tuple[int, int] | None = None,
               tasks: int | None = None) -> DataFrame:
    """Join rows of ``right`` whose ``time`` lies in the left row's closed range [lo, hi].

    ``on`` lists (left column, right column) equality pairs.  ``lo`` and ``hi``
    are expressions over ``left``; ``time`` is a column of ``right``.  Column
    names of the two sides must not clash apart from what the caller drops.
    Only inner joins are supported: an outer join would emit one unmatched
    row per bin.  ``levels`` above 1 is for ranges of any length (see
    ``levels_for``): rows of ``right`` are then repeated once per level.

    ``deal`` (groups, parts) deals both sides by the first pair of ``on``, which
    has about so many values, and that many parts of each.  A result far larger
    than the inputs can then be written by that column as it comes, without
    another shuffle or sort (see ``tables.written_as_joined``).

    ``tasks`` joins in so many tasks (see ``dealing``) instead of leaving their
    number to Spark, which goes by bytes and not by what the rows become.
    """
    if how != "inner":
        raise ValueError("range_join supports inner joins only")
    lo_name, hi_name = "_range_lo", "_range_hi"
    l = (left.withColumn(lo_name, lo).withColumn(hi_name, hi)
         .withColumn(BIN_COLUMN, F.explode(_bins(F.col(lo_name), F.col(hi_name), bin_size, levels) if levels > 1 else
                                           _small_bins(F.col(lo_name), F.col(hi_name), bin_size))))
    bin_ = floor_div(F.col(time), bin_size)
    r = right.withColumn(BIN_COLUMN + "_r", bin_ if levels == 1 else F.explode(F.array(*(
        F.struct(F.lit(k).alias("level"), floor_div(bin_, WIDER ** k).alias("bin")) for k in range(levels)))))
    pairs = [*on, (BIN_COLUMN, BIN_COLUMN + "_r")]
    if deal:
        groups, parts = deal
        # A fixed number of tasks, as small inputs do not mean few rows to write; Spark deals rows to more than 200 by sorting them in memory.
        tasks = min(groups * parts * 2, 200)
        part = [F.pmod(F.hash(*(pair[side] for pair in pairs)), F.lit(parts)) for side in (0, 1)]
        l = l.withColumn(PART_COLUMN, part[0]).repartition(tasks, on[0][0], PART_COLUMN)
        r = r.withColumn(PART_COLUMN + "_r", part[1]).repartition(tasks, on[0][1], PART_COLUMN + "_r")
        pairs.insert(1, (PART_COLUMN, PART_COLUMN + "_r"))
    elif tasks:
        l, r = l.repartition(tasks, *(lc for lc, _ in pairs)), r.repartition(tasks, *(rc for _, rc in pairs))
    cond = reduce(and_, (l[lc] == r[rc] for lc, rc in pairs)) & r[time].between(l[lo_name], l[hi_name])
    return l.join(r, cond, "inner").drop(BIN_COLUMN, BIN_COLUMN + "_r", PART_COLUMN, PART_COLUMN + "_r", lo_name, hi_name)


def band_join(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]], anchor: str,
              time: str, tolerance: int, bin_size: int | None = None, tasks: int | None = None) -> DataFrame:
    """Join rows of ``right`` whose ``time`` lies within ``tolerance`` of the left ``anchor``.

    Both band ends are inclusive.  The default bin is wide enough that a band
    touches at most two bins.
    """
    if tolerance < 0:
        raise ValueError("tolerance must be non-negative")
    size = bin_size or max(60, 2 * tolerance + 1)
    a = F.col(anchor)
    # A time too near the ends of the bigint range has no band and matches nothing.
    lo, hi = F.try_subtract(a, F.lit(tolerance)), F.try_add(a, F.lit(tolerance))
    return range_join(left, right, on, lo, hi, time, size, tasks=tasks)


def interval_join(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]], lo: str,
                  hi: str, time: str, bin_size: int = 300, levels: int = 1, deal: tuple[int, int] | None = None,
                  tasks: int | None = None) -> DataFrame:
    """Join rows of ``right`` whose ``time`` lies in the left interval [lo, hi]."""
    return range_join(left, right, on, F.col(lo), F.col(hi), time, bin_size, levels=levels, deal=deal, tasks=tasks)
