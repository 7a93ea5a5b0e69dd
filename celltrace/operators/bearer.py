"""Bearer windows of calls and the events inside them.

Inputs are prepared by the caller:

* ``calls``: one row per call record with ``call_id, start_ts, end_call_ts,
  join_key`` and ``call_hour``, the event-hour label the call is matched in.
* ``events``: network events with ``event_id, msisdn, eci, event_time,
  date_hour`` and ``match_key``, the value compared with ``join_key`` (the raw
  ``msisdn`` for exact matching, a normalised one otherwise).

A call and an event meet only when ``join_key = match_key`` and
``call_hour = date_hour``, so one job can process any number of hours without
mixing them.  Two ways to pick windows exist and they give different answers
in general:

* tightest: per distinct call, the latest activation within the tolerance of
  ``start_ts`` and the earliest deactivation within the tolerance of
  ``end_call_ts``; one window per call, possibly with a NULL or inverted bound.
* all pairs: per call row, every (activation, deactivation) pair in band;
  repeated call rows and repeated markers multiply the windows.

Repeated rows are carried as a multiplicity column ``_mult`` while joining and
expanded only at the end, so a repeated call or marker costs one comparison
instead of one per copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltrace.operators.range_join import band_join, interval_join
from celltrace.schemas import ACTIVATE, CELL_DETECT_COLUMNS, DEACTIVATE

CALL_GROUP = ["call_id", "start_ts", "end_call_ts", "join_key", "call_hour"]
WINDOW_COLUMNS = CALL_GROUP + ["activate_time", "deactivate_time"]
MULT = "_mult"


def bearer_markers(events: DataFrame) -> DataFrame:
    """Only bearer activations and deactivations; event type compared exactly."""
    return events.where(F.col("event_id").isin(ACTIVATE, DEACTIVATE))


def marker_side(events: DataFrame, kind: str | None = None) -> DataFrame:
    """Markers renamed for the band join: kind, key, hour and time."""
    m = bearer_markers(events)
    if kind is not None:
        m = m.where(F.col("event_id") == kind)
    return m.select(F.col("event_id").alias("m_kind"), F.col("match_key").alias("m_key"),
                    F.col("date_hour").alias("m_hour"), F.col("event_time").alias("m_time"))


def marker_hits(calls: DataFrame, events: DataFrame, tolerance: int) -> DataFrame:
    """Markers in band of each call row: activations near the start, deactivations near the end.

    One band join serves both ends: every call row becomes two bands, each
    anchored on its end and matched only with its kind of marker.  Columns:
    the call group, ``kind``, ``anchor`` and the marker time ``m_time``.
    """
    bands = (calls.select(*CALL_GROUP)
             .withColumn("_band", F.explode(F.array(
                 F.struct(F.lit(ACTIVATE).alias("kind"), F.col("start_ts").alias("anchor")),
                 F.struct(F.lit(DEACTIVATE).alias("kind"), F.col("end_call_ts").alias("anchor")))))
             .select(*CALL_GROUP, "_band.kind", "_band.anchor"))
    return band_join(bands, marker_side(events),
                     on=[("join_key", "m_key"), ("call_hour", "m_hour"), ("kind", "m_kind")],
                     anchor="anchor", time="m_time", tolerance=tolerance)


def window_bounds(hits: DataFrame, *extra_keys: str) -> DataFrame:
    """Latest activation and earliest deactivation per call group (and extra keys) of marker hits."""
    return (hits.groupBy(*extra_keys, *CALL_GROUP)
            .agg(F.max(F.when(F.col("kind") == ACTIVATE, F.col("m_time"))).alias("activate_time"),
                 F.min(F.when(F.col("kind") == DEACTIVATE, F.col("m_time"))).alias("deactivate_time")))


def tightest_windows(calls: DataFrame, events: DataFrame, tolerance: int = 3) -> DataFrame:
    """One row per distinct call group with a marker in band: latest activation, earliest deactivation.

    A missing side is NULL; inverted windows are kept.  Columns: ``WINDOW_COLUMNS``.
    """
    return window_bounds(marker_hits(calls, events, tolerance))


def pair_windows(calls: DataFrame, events: DataFrame, tolerance: int = 3) -> DataFrame:
    """Every (activation, deactivation) pair of times in band per call, with ``_mult`` copies.

    ``_mult`` counts the pair's call rows times its activations times its
    deactivations, so a call has few rows here however many markers a busy
    phone sends in a second.  Inverted pairs are kept.
    """
    grouped = calls.groupBy(*CALL_GROUP).agg(F.count(F.lit(1)).alias(MULT))

    def counted(kind: str) -> DataFrame:
        return marker_side(events, kind).groupBy("m_key", "m_hour", "m_time").agg(F.count(F.lit(1)).alias("m_n"))

    acts = (band_join(grouped, counted(ACTIVATE),
                      on=[("join_key", "m_key"), ("call_hour", "m_hour")],
                      anchor="start_ts", time="m_time", tolerance=tolerance)
            .select(*CALL_GROUP, (F.col(MULT) * F.col("m_n")).alias(MULT), F.col("m_time").alias("activate_time")))
    deacts = (band_join(grouped.select(*CALL_GROUP), counted(DEACTIVATE),
                        on=[("join_key", "m_key"), ("call_hour", "m_hour")],
                        anchor="end_call_ts", time="m_time", tolerance=tolerance)
              .select(*CALL_GROUP, "m_n", F.col("m_time").alias("deactivate_time")))
    return acts.join(deacts, on=CALL_GROUP, how="inner").select(*WINDOW_COLUMNS, (F.col(MULT) * F.col("m_n")).alias(MULT))


def expand(df: DataFrame, mult: str = MULT) -> DataFrame:
    """Turn a multiplicity column back into repeated rows."""
    return (df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(mult).cast("int"))))
            .drop("_copy", mult))


def usable(windows: DataFrame) -> DataFrame:
    """Windows with both bounds present and not inverted."""
    return windows.where(F.col("activate_time") <= F.col("deactivate_time"))


def events_in_windows(windows: DataFrame, events: DataFrame, bin_size: int = 300, deal: tuple[int, int] | None = None) -> DataFrame:
    """Every event of the window's subscriber and hour with ``activate_time <= event_time <= deactivate_time``.

    Output columns are the cell-detection result columns, plus ``_mult`` when
    the windows carry one.  With ``deal`` (number of hours, parts of each) the
    rows come dealt by filed hour, ready to be written by hour.
    """
    has_mult = MULT in windows.columns
    w = usable(windows).select(*WINDOW_COLUMNS, *([MULT] if has_mult else []))
    ev = events.select("event_id", "eci", "msisdn", "event_time", "date_hour",
                       F.col("match_key").alias("_ev_key"))
    joined = interval_join(w, ev, on=[("call_hour", "date_hour"), ("join_key", "_ev_key")],
                           lo="activate_time", hi="deactivate_time", time="event_time",
                           bin_size=bin_size, deal=deal)
    return joined.select(*CELL_DETECT_COLUMNS, *([MULT] if has_mult else []))


def cell_seconds(events: DataFrame, tasks: int) -> DataFrame:
    """``events`` counted (``n``) by subscriber, filed hour, second and cell, each with the one before it.

    This is for questions about cells alone.  However many events a busy phone
    sends, a window meets only as many rows as it has seconds and cells.
    ``before_time`` and ``before_eci`` are the subscriber's previous second and cell
    in that hour, found once here and not once for every window.  ``tasks``: see ``dealing``.
    """
    known = events.where("match_key IS NOT NULL AND date_hour IS NOT NULL AND event_time IS NOT NULL")
    # One layout serves both the counts and the order within an hour.
    counted = (known.repartition(tasks, "match_key", "date_hour").groupBy("match_key", "date_hour", "event_time", "eci")
               .agg(F.min("msisdn").alias("msisdn"), F.count(F.lit(1)).alias("n")))
    # Rows without a cell are ordered apart, so the row before always has one.
    steps = Window.partitionBy("match_key", "date_hour", F.col("eci").isNull()).orderBy("event_time", "eci")
    return counted.select("*", F.lag("event_time").over(steps).alias("before_time"), F.lag("eci").over(steps).alias("before_eci"))


def cells_in_windows(windows: DataFrame, seconds: DataFrame, tasks: int, bin_size: int = 300) -> DataFrame:
    """The rows of ``events_in_windows`` without event types, counted: one row per window, second and cell.

    ``prev_eci`` is the cell before, in (event_time, eci) order of the window; NULL at its first.
    """
    joined = interval_join(usable(windows).select(*WINDOW_COLUMNS), seconds, on=[("join_key", "match_key"), ("call_hour", "date_hour")],
                           lo="activate_time", hi="deactivate_time", time="event_time", bin_size=bin_size, tasks=tasks)
    inside = F.when(F.col("before_time") >= F.col("activate_time"), F.col("before_eci"))
    return joined.select("call_id", "start_ts", "end_call_ts", "activate_time", "deactivate_time", "eci", "msisdn",
                         "event_time", "date_hour", "n", inside.alias("prev_eci"))
