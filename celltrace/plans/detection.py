"""Cell detection: which cells a subscriber used during each call.

For a filed hour, a call's subscriber is the callee of an ``MT`` call and the
caller otherwise.  The subscriber's bearer activation near the call start and
deactivation near the call end bound a window; every network event of the
subscriber filed in the same hour with its time inside the window is one
output row, with its cell id (``eci``).

Two window rules exist (see ``celltrace.operators.bearer``): the tightest
window per call and every activation/deactivation pair.  The jobs here cut the
inputs to the requested hours at the source, run one lazy plan and write the
result as a table partitioned by ``date_hour``.

The same plan serves one hour, one day and any set of hours: the call's
filing label ``part_date-part_hour`` is part of the join key, so hours never
combine even for one subscriber.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace import schemas
from celltrace.functions.clock import filing_label
from celltrace.functions.phones import normalize_phone, subscriber_key
from celltrace.operators import bearer
from celltrace.operators.dealing import tasks_for
from celltrace.operators.range_join import interval_join
from celltrace.operators.tables import replace_partitions, write_table, written_as_joined
from celltrace.plans import ingest
from celltrace.session import table_location
from celltrace.sources import lake, scans

DEFAULT_DATE = "2025-03-04"
DEFAULT_HOUR = 10
DEFAULT_TOLERANCE = 3

TIGHTEST = "tightest"
ALL_PAIRS = "all_pairs"

#: Calls of a filed hour for each part in which the hour's result is written.
CALLS_PER_PART = 2000
#: Parts of all hours of one job; beyond them parts grow instead.
MOST_PARTS = 200
#: Seconds of a bin where windows meet events: about as long as a call, so that few events outside a window are compared.
LISTING_BIN = 60


def prepare_calls(calls: DataFrame, normalized: bool = False) -> DataFrame:
    """Call rows with their subscriber key and the event-hour label they match in."""
    key = subscriber_key()
    if normalized:
        key = normalize_phone(key)
    return calls.select("call_id", "start_ts", "end_call_ts",
                        key.alias("join_key"), filing_label().alias("call_hour"))


def prepare_events(events: DataFrame, normalized: bool = False) -> DataFrame:
    """Events with the value their subscriber is matched on."""
    key = normalize_phone("msisdn") if normalized else F.col("msisdn")
    return events.select("event_id", "msisdn", "eci", "event_time", "date_hour", key.alias("match_key"))


def detect(calls: DataFrame, events: DataFrame, mode: str = TIGHTEST, tolerance: int = DEFAULT_TOLERANCE,
           normalized: bool = False, deal: tuple[int, int] | None = None) -> DataFrame:
    """Cell-detection rows for already sliced calls and events (any set of hours).

    ``deal`` (number of hours, parts of each): deal the rows by hour, to be written by hour.
    """
    c = prepare_calls(calls, normalized)
    e = prepare_events(events, normalized)
    if mode == TIGHTEST:
        return bearer.events_in_windows(bearer.tightest_windows(c, e, tolerance), e, LISTING_BIN, deal)
    if mode == ALL_PAIRS:
        return bearer.expand(bearer.events_in_windows(bearer.pair_windows(c, e, tolerance), e, LISTING_BIN, deal))
    raise ValueError(f"unknown window mode {mode!r}")


def detect_cells(calls: DataFrame, events: DataFrame, tolerance: int = DEFAULT_TOLERANCE) -> DataFrame:
    """The rows of the tightest-window ``detect`` counted (``n``) by window, second and cell, with the subscriber's cell before."""
    c, e = prepare_calls(calls), prepare_events(events)
    tasks = tasks_for(events)
    return bearer.cells_in_windows(bearer.tightest_windows(c, e, tolerance), bearer.cell_seconds(e, tasks), tasks)


def filled_hours(calls: DataFrame, events: DataFrame, mode: str = TIGHTEST,
                 tolerance: int = DEFAULT_TOLERANCE, normalized: bool = False) -> DataFrame:
    """The filed hours for which ``detect`` returns rows, found from the windows alone.

    A usable window always contains its own activation, an event of the same
    subscriber and hour, so an hour has result rows exactly when it has a
    usable window.  This costs the marker join only, not the event join.
    """
    c = prepare_calls(calls, normalized)
    e = prepare_events(events, normalized)
    windows = (bearer.tightest_windows(c, e, tolerance) if mode == TIGHTEST
               else bearer.pair_windows(c, e, tolerance))
    return bearer.usable(windows).select("call_hour").distinct()


def slice_hours(calls: DataFrame, events: DataFrame, labels: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Calls filed under, and events filed in, a list of hour labels (date, dash, hour).

    Calls are also filtered by the labels' dates, which prunes a partitioned table.
    """
    dates = sorted({label.rpartition("-")[0] for label in labels})
    return (calls.where(F.col("part_date").isin(dates) & filing_label().isin(list(labels))),
            scans.events_in_hours(events, list(labels)))


def detect_hours(calls: DataFrame, events: DataFrame, hours: Sequence[tuple[str, int]],
                 mode: str = TIGHTEST, tolerance: int = DEFAULT_TOLERANCE,
                 normalized: bool = False) -> DataFrame:
    """Detection for a list of (date, hour) filings, each hour on its own, in one plan."""
    c, e = slice_hours(calls, events, [scans.event_hour_label(d, h) for d, h in hours])
    return detect(c, e, mode, tolerance, normalized)


def detect_hour(calls: DataFrame, events: DataFrame, date: str, hour: int, mode: str = TIGHTEST,
                tolerance: int = DEFAULT_TOLERANCE, normalized: bool = False) -> DataFrame:
    return detect(scans.calls_in_partition(calls, date, hour),
                  scans.events_in_hours(events, [scans.event_hour_label(date, hour)]),
                  mode, tolerance, normalized)


def detect_day(calls: DataFrame, events: DataFrame, date: str, mode: str = TIGHTEST,
               tolerance: int = DEFAULT_TOLERANCE) -> DataFrame:
    """The bag union of the 24 hourly detections of one day, in one plan."""
    return detect(*slice_day(calls, events, date), mode, tolerance)


def slice_day(calls: DataFrame, events: DataFrame, date: str) -> tuple[DataFrame, DataFrame]:
    """Calls and events filed on one day."""
    return scans.calls_on_day(calls, date), scans.events_in_hours(events, scans.day_hour_labels(date))


def deal_for(calls: DataFrame, hours: int) -> tuple[int, int]:
    """The number of filed hours, and in how many parts to write each, from the calls filed in them."""
    return hours, 1 + min(calls.count() // CALLS_PER_PART, MOST_PARTS) // hours


def write_hour(spark: SparkSession, data_dir: str, date: str, hour: int, mode: str, tolerance: int, table: str) -> DataFrame:
    """Detect one filed hour and write it over the result table.

    The rows can be far more than the calls and events they come from, so they
    are written where they are joined.
    """
    calls = scans.calls_in_partition(lake.read_calls(spark, data_dir), date, hour)
    events = scans.events_in_hours(lake.read_events(spark, data_dir), [scans.event_hour_label(date, hour)])
    with written_as_joined(spark):
        return write_table(detect(calls, events, mode, tolerance, deal=deal_for(calls, 1)), table, table_location(spark, table),
                           ["date_hour"], schemas.CELL_DETECT_COLUMNS, rebalance=False)


def replace_hours(calls: DataFrame, events: DataFrame, labels: Sequence[str], mode: str, tolerance: int, table: str, path: str) -> None:
    """Detect calls and events already sliced to these hours and replace just these hours of the result table."""
    with written_as_joined(calls.sparkSession):
        replace_partitions(detect(calls, events, mode, tolerance, deal=deal_for(calls, len(labels))), table, path,
                           schemas.CELL_DETECT, "date_hour", labels, rebalance=False,
                           filled=filled_hours(calls, events, mode, tolerance))


def cell_detect_tightest(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE,
                         hour: int = DEFAULT_HOUR, tolerance: int = DEFAULT_TOLERANCE,
                         table: str = "cell_detect_tightest") -> DataFrame:
    """Tightest-window detection of one filed hour, written over the result table."""
    return write_hour(spark, data_dir, date, hour, TIGHTEST, tolerance, table)


def cell_detect_all_pairs(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE,
                          hour: int = DEFAULT_HOUR, tolerance: int = DEFAULT_TOLERANCE,
                          table: str = "cell_detect_all_pairs") -> DataFrame:
    """All-pairs detection of one filed hour, written over its own result table."""
    return write_hour(spark, data_dir, date, hour, ALL_PAIRS, tolerance, table)


def cell_detect_normalized(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE,
                           hour: int = DEFAULT_HOUR, tolerance: int = DEFAULT_TOLERANCE) -> DataFrame:
    """Tightest-window detection with phone spellings unified on both sides."""
    return detect_hour(lake.read_calls(spark, data_dir), lake.read_events(spark, data_dir),
                       date, hour, TIGHTEST, tolerance, normalized=True)


def run_day(spark: SparkSession, data_dir: str, date: str, mode: str, table: str,
            tolerance: int = DEFAULT_TOLERANCE) -> DataFrame:
    """Daily entry point: detect every hour of ``date`` and replace only that day's partitions."""
    calls, events = slice_day(lake.read_calls(spark, data_dir), lake.read_events(spark, data_dir), date)
    replace_hours(calls, events, scans.day_hour_labels(date), mode, tolerance, table, table_location(spark, table))
    return (spark.table(table).where(F.col("date_hour").isin(scans.day_hour_labels(date)))
            .select(*schemas.CELL_DETECT_COLUMNS))


def cell_detect_day(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE,
                    tolerance: int = DEFAULT_TOLERANCE) -> DataFrame:
    return run_day(spark, data_dir, date, TIGHTEST, "cell_detect_daily", tolerance)


def cell_detect_day_all_pairs(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE,
                              tolerance: int = DEFAULT_TOLERANCE) -> DataFrame:
    return run_day(spark, data_dir, date, ALL_PAIRS, "cell_detect_daily_all_pairs", tolerance)


def cell_detect_from_tables(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE,
                            hour: int = DEFAULT_HOUR, tolerance: int = DEFAULT_TOLERANCE) -> DataFrame:
    """Tightest-window detection read from the partitioned call and event tables.

    The raw files are loaded into the catalogued tables partitioned by filing
    hour (as the ingest jobs do), and the detection then reads them by name, so
    partition pruning limits both scans to the one hour's folders.
    """
    ingest.ingest_call_table(lake.read_calls(spark, data_dir))
    ingest.ingest_events(spark, data_dir)
    return detect_hour(spark.table(ingest.CALL_TABLE), spark.table(ingest.EVENT_TABLE), date, hour,
                       TIGHTEST, tolerance)


def marker_offset_profile(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE,
                          search: int = 30) -> DataFrame:
    """How far each call's nearest bearer markers lie from its start and end, to choose the tolerance.

    For every distinct call of the day (hours kept apart as in the detection),
    the activation nearest to ``start_ts`` and the deactivation nearest to
    ``end_call_ts`` within ``search`` seconds give an offset (marker time minus
    anchor; on a tie the earlier marker).  Output: marker kind, offset (NULL
    when no marker is that close) and the number of calls.
    """
    calls = prepare_calls(scans.calls_on_day(lake.read_calls(spark, data_dir), date))
    events = prepare_events(scans.events_in_hours(lake.read_events(spark, data_dir),
                                                  scans.day_hour_labels(date)))
    hits = bearer.marker_hits(calls, events, search)
    delta = F.col("m_time") - F.col("anchor")
    nearest = (hits.groupBy(*bearer.CALL_GROUP, "kind")
               .agg(F.min(F.struct(F.abs(delta).alias("dist"), delta.alias("offset"))).alias("_n"))
               .select(*bearer.CALL_GROUP, "kind", F.col("_n.offset").alias("offset")))
    kinds = F.explode(F.array(F.lit(schemas.ACTIVATE), F.lit(schemas.DEACTIVATE)))
    groups = calls.select(*bearer.CALL_GROUP).distinct().select(*bearer.CALL_GROUP, kinds.alias("kind"))
    keys = [*bearer.CALL_GROUP, "kind"]
    found = nearest.select(*[F.col(k).alias(f"_n{i}") for i, k in enumerate(keys)], "offset")
    joined = groups.join(found, [F.col(k).eqNullSafe(F.col(f"_n{i}")) for i, k in enumerate(keys)], "left")
    return joined.groupBy("kind", "offset").agg(F.count(F.lit(1)).alias("n_calls"))


# ---------------------------------------------------------------- windows only

def _hour_inputs(spark: SparkSession, data_dir: str, date: str, hour: int):
    calls = scans.calls_in_partition(lake.read_calls(spark, data_dir), date, hour)
    events = scans.events_in_hours(lake.read_events(spark, data_dir), [scans.event_hour_label(date, hour)])
    return prepare_calls(calls), prepare_events(events)


_WINDOW_OUT = ["call_id", "start_ts", "end_call_ts", "join_key", "activate_time", "deactivate_time"]


def bearer_window_tightest(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE,
                           hour: int = DEFAULT_HOUR, tolerance: int = DEFAULT_TOLERANCE) -> DataFrame:
    """Each call's latest activation near its start and earliest deactivation near its end."""
    c, e = _hour_inputs(spark, data_dir, date, hour)
    return bearer.tightest_windows(c, e, tolerance).select(*_WINDOW_OUT)


def bearer_window_pairs(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE,
                        hour: int = DEFAULT_HOUR, tolerance: int = DEFAULT_TOLERANCE) -> DataFrame:
    """Every activation/deactivation pair around each call row, inverted pairs included."""
    c, e = _hour_inputs(spark, data_dir, date, hour)
    return bearer.expand(bearer.pair_windows(c, e, tolerance).select(*_WINDOW_OUT, bearer.MULT))


def call_window_status(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE,
                       hour: int = DEFAULT_HOUR, tolerance: int = DEFAULT_TOLERANCE) -> DataFrame:
    """Why each call of the hour did or did not get a usable bearer window."""
    c, e = _hour_inputs(spark, data_dir, date, hour)
    windows = bearer.tightest_windows(c, e, tolerance)
    groups = c.select(*bearer.CALL_GROUP).distinct()
    # Null-safe keys: a call with a NULL start can still have a deactivation.
    joined = (groups.alias("g")
              .join(windows.alias("w"),
                    [F.col(f"g.{k}").eqNullSafe(F.col(f"w.{k}")) for k in bearer.CALL_GROUP], "left")
              .select("g.*", "w.activate_time", "w.deactivate_time"))
    a, d = F.col("activate_time"), F.col("deactivate_time")
    status = (F.when(F.col("join_key").isNull(), "no_subscriber")
              .when(a.isNull() & d.isNull(), "no_markers")
              .when(a.isNull(), "no_activation")
              .when(d.isNull(), "no_deactivation")
              .when(a > d, "inverted")
              .otherwise("ok"))
    return joined.select(*_WINDOW_OUT, status.alias("status"))


def cell_detect_variant_diff(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE,
                             hour: int = DEFAULT_HOUR, tolerance: int = DEFAULT_TOLERANCE) -> DataFrame:
    """Rows per call of the two detection variants, to see where all-pairs adds rows."""
    calls, events = lake.read_calls(spark, data_dir), lake.read_events(spark, data_dir)
    c = prepare_calls(scans.calls_in_partition(calls, date, hour))
    e = prepare_events(scans.events_in_hours(events, [scans.event_hour_label(date, hour)]))
    tight = (bearer.events_in_windows(bearer.tightest_windows(c, e, tolerance), e)
             .groupBy("call_id").agg(F.count(F.lit(1)).alias("tightest_rows")))
    pairs = (bearer.events_in_windows(bearer.pair_windows(c, e, tolerance), e)
             .groupBy("call_id").agg(F.sum(bearer.MULT).alias("all_pairs_rows")))
    return (tight.join(pairs, "call_id", "full_outer")
            .select("call_id", F.coalesce("tightest_rows", F.lit(0)).cast("long").alias("tightest_rows"),
                    F.coalesce("all_pairs_rows", F.lit(0)).cast("long").alias("all_pairs_rows")))


def tolerance_sensitivity(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE,
                          hour: int = DEFAULT_HOUR, tolerances: Sequence[int] = range(7)) -> DataFrame:
    """Windows, calls and rows of the tightest detection of one hour, per tolerance.

    All tolerances run in one plan: the marker join uses the largest band, and
    each tolerance keeps only its own markers before taking max and min.
    """
    c, e = _hour_inputs(spark, data_dir, date, hour)
    tols = sorted(set(int(t) for t in tolerances))
    tol_df = spark.createDataFrame([(t,) for t in tols], "tolerance int")
    hits = bearer.marker_hits(c, e, max(tols))
    # A marker at distance d from its anchor counts for every tolerance >= d.
    dist = F.abs(F.col("m_time") - F.col("anchor"))
    per_tol = hits.withColumn("tolerance", F.explode(
        F.filter(F.array(*[F.lit(t) for t in tols]), lambda t: t >= dist)))
    windows = bearer.usable(bearer.window_bounds(per_tol, "tolerance"))
    ev = e.select("event_time", "date_hour", F.col("match_key").alias("_ev_key"))
    rows = (interval_join(windows, ev, on=[("join_key", "_ev_key"), ("call_hour", "date_hour")],
                          lo="activate_time", hi="deactivate_time", time="event_time")
            .groupBy("tolerance").agg(F.count(F.lit(1)).alias("n_rows")))
    stats = windows.groupBy("tolerance").agg(F.count(F.lit(1)).alias("n_windows"),
                                             F.countDistinct("call_id").alias("n_calls"))
    return (tol_df.join(stats, "tolerance", "left").join(rows, "tolerance", "left")
            .select("tolerance",
                    F.coalesce("n_windows", F.lit(0)).cast("long").alias("n_windows"),
                    F.coalesce("n_calls", F.lit(0)).cast("long").alias("n_calls"),
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))


# ------------------------------------------------------ expected-result SQL
# The hour's calls, their subscriber key and the hour's events, in DuckDB /
# Spark SQL over the raw tables; the SQL statements below continue this WITH.
HOUR_INPUTS_SQL = """
WITH calls AS (
  SELECT call_id, start_ts, end_call_ts,
         CASE WHEN call_type = 'MT' THEN to_phone_enc ELSE from_phone_enc END AS join_key
  FROM sip_invite WHERE part_date = '2025-03-04' AND part_hour = 10
), hour_events AS (
  SELECT * FROM ebs WHERE date_hour = '2025-03-04-10'
)"""

TIGHTEST_WINDOWS_SQL = HOUR_INPUTS_SQL + """
, hits AS (
  SELECT calls.*, event_id, event_time FROM calls JOIN hour_events ON join_key = msisdn AND (
    (event_id = 'l_bearer_activate' AND event_time BETWEEN start_ts - 3 AND start_ts + 3) OR
    (event_id = 'l_bearer_deactivate' AND event_time BETWEEN end_call_ts - 3 AND end_call_ts + 3))
)
SELECT call_id, start_ts, end_call_ts, join_key,
       max(CASE WHEN event_id = 'l_bearer_activate' THEN event_time END) AS activate_time,
       min(CASE WHEN event_id = 'l_bearer_deactivate' THEN event_time END) AS deactivate_time
FROM hits GROUP BY call_id, start_ts, end_call_ts, join_key
"""

WINDOW_PAIRS_SQL = HOUR_INPUTS_SQL + """
, acts AS (
  SELECT calls.*, event_time AS activate_time FROM calls JOIN hour_events ON join_key = msisdn
    AND event_id = 'l_bearer_activate' AND event_time BETWEEN start_ts - 3 AND start_ts + 3
)
SELECT acts.call_id, acts.start_ts, acts.end_call_ts, acts.join_key, activate_time,
       event_time AS deactivate_time
FROM acts JOIN hour_events ON join_key = msisdn
  AND event_id = 'l_bearer_deactivate' AND event_time BETWEEN end_call_ts - 3 AND end_call_ts + 3
"""

TIGHTEST_WINDOW_EVENTS_SQL = """
SELECT w.call_id, w.start_ts, w.end_call_ts, w.activate_time, w.deactivate_time,
       e.event_id, e.eci, e.msisdn, e.event_time, e.date_hour
FROM (""" + TIGHTEST_WINDOWS_SQL + """) w
JOIN ebs e ON e.date_hour = '2025-03-04-10' AND w.join_key = e.msisdn
  AND e.event_time BETWEEN w.activate_time AND w.deactivate_time
"""

ALL_PAIR_WINDOW_EVENTS_SQL = """
SELECT w.call_id, w.start_ts, w.end_call_ts, w.activate_time, w.deactivate_time,
       e.event_id, e.eci, e.msisdn, e.event_time, e.date_hour
FROM (""" + WINDOW_PAIRS_SQL + """) w
JOIN ebs e ON e.date_hour = '2025-03-04-10' AND w.join_key = e.msisdn
  AND e.event_time BETWEEN w.activate_time AND w.deactivate_time
"""

NORMALIZED_TIGHTEST_EVENTS_SQL = """
WITH calls AS (
  SELECT call_id, start_ts, end_call_ts,
    nullif(regexp_replace(regexp_replace(regexp_replace(
      CASE WHEN call_type = 'MT' THEN to_phone_enc ELSE from_phone_enc END,
      '^\\s+|\\s+$', '', 'g'), '^\\+', ''), '^0+', ''), '') AS join_key
  FROM sip_invite WHERE part_date = '2025-03-04' AND part_hour = 10
), hour_events AS (
  SELECT *, nullif(regexp_replace(regexp_replace(regexp_replace(msisdn, '^\\s+|\\s+$', '', 'g'),
    '^\\+', ''), '^0+', ''), '') AS match_key
  FROM ebs WHERE date_hour = '2025-03-04-10'
), hits AS (
  SELECT calls.*, event_id, event_time FROM calls JOIN hour_events ON join_key = match_key AND (
    (event_id = 'l_bearer_activate' AND event_time BETWEEN start_ts - 3 AND start_ts + 3) OR
    (event_id = 'l_bearer_deactivate' AND event_time BETWEEN end_call_ts - 3 AND end_call_ts + 3))
), w AS (
  SELECT call_id, start_ts, end_call_ts, join_key,
         max(CASE WHEN event_id = 'l_bearer_activate' THEN event_time END) AS activate_time,
         min(CASE WHEN event_id = 'l_bearer_deactivate' THEN event_time END) AS deactivate_time
  FROM hits GROUP BY call_id, start_ts, end_call_ts, join_key
)
SELECT w.call_id, w.start_ts, w.end_call_ts, w.activate_time, w.deactivate_time,
       e.event_id, e.eci, e.msisdn, e.event_time, e.date_hour
FROM w JOIN hour_events e ON w.join_key = e.match_key
  AND e.event_time BETWEEN w.activate_time AND w.deactivate_time
"""

CALL_WINDOW_STATUS_SQL = """
WITH w AS (""" + TIGHTEST_WINDOWS_SQL + """), g AS (
  SELECT DISTINCT call_id, start_ts, end_call_ts,
         CASE WHEN call_type = 'MT' THEN to_phone_enc ELSE from_phone_enc END AS join_key
  FROM sip_invite WHERE part_date = '2025-03-04' AND part_hour = 10
)
SELECT g.call_id, g.start_ts, g.end_call_ts, g.join_key, w.activate_time, w.deactivate_time,
  CASE WHEN g.join_key IS NULL THEN 'no_subscriber'
       WHEN w.activate_time IS NULL AND w.deactivate_time IS NULL THEN 'no_markers'
       WHEN w.activate_time IS NULL THEN 'no_activation'
       WHEN w.deactivate_time IS NULL THEN 'no_deactivation'
       WHEN w.activate_time > w.deactivate_time THEN 'inverted' ELSE 'ok' END AS status
FROM g LEFT JOIN w ON g.call_id = w.call_id AND g.start_ts IS NOT DISTINCT FROM w.start_ts
  AND g.end_call_ts IS NOT DISTINCT FROM w.end_call_ts AND g.join_key IS NOT DISTINCT FROM w.join_key
"""

VARIANT_ROW_COUNTS_SQL = """
WITH t AS (SELECT call_id, count(*) AS n FROM (""" + TIGHTEST_WINDOW_EVENTS_SQL + """) GROUP BY call_id),
p AS (SELECT call_id, count(*) AS n FROM (""" + ALL_PAIR_WINDOW_EVENTS_SQL + """) GROUP BY call_id)
SELECT coalesce(t.call_id, p.call_id) AS call_id, coalesce(t.n, 0) AS tightest_rows,
       coalesce(p.n, 0) AS all_pairs_rows
FROM t FULL OUTER JOIN p ON t.call_id = p.call_id
"""

TOLERANCE_SWEEP_SQL = HOUR_INPUTS_SQL + """
, tol AS (SELECT CAST(range AS INTEGER) AS tolerance FROM range(0, 7)),
w AS (
  SELECT tol.tolerance, c.call_id, c.start_ts, c.end_call_ts, c.join_key,
    max(CASE WHEN e.event_id = 'l_bearer_activate' AND e.event_time BETWEEN c.start_ts - tol.tolerance
             AND c.start_ts + tol.tolerance THEN e.event_time END) AS activate_time,
    min(CASE WHEN e.event_id = 'l_bearer_deactivate' AND e.event_time BETWEEN c.end_call_ts - tol.tolerance
             AND c.end_call_ts + tol.tolerance THEN e.event_time END) AS deactivate_time
  FROM tol, calls c JOIN hour_events e ON c.join_key = e.msisdn
  GROUP BY ALL
), ok AS (SELECT * FROM w WHERE activate_time <= deactivate_time),
r AS (
  SELECT ok.tolerance, count(*) AS n_rows FROM ok JOIN hour_events e ON ok.join_key = e.msisdn
    AND e.event_time BETWEEN ok.activate_time AND ok.deactivate_time GROUP BY ok.tolerance
), s AS (
  SELECT tolerance, count(*) AS n_windows, count(DISTINCT call_id) AS n_calls FROM ok GROUP BY tolerance
)
SELECT tol.tolerance, coalesce(s.n_windows, 0) AS n_windows, coalesce(s.n_calls, 0) AS n_calls,
       coalesce(r.n_rows, 0) AS n_rows
FROM tol LEFT JOIN s USING (tolerance) LEFT JOIN r USING (tolerance)
"""

# Tightest-window detection of every filed hour, each hour on its own.
ALL_HOURS_DETECTION_SQL = """
WITH calls AS (
  SELECT call_id, start_ts, end_call_ts, part_date || '-' || CAST(part_hour AS VARCHAR) AS call_hour,
         CASE WHEN call_type = 'MT' THEN to_phone_enc ELSE from_phone_enc END AS join_key
  FROM sip_invite
), hits AS (
  SELECT calls.*, event_id, event_time FROM calls JOIN ebs
    ON join_key = msisdn AND call_hour = date_hour AND (
    (event_id = 'l_bearer_activate' AND event_time BETWEEN start_ts - 3 AND start_ts + 3) OR
    (event_id = 'l_bearer_deactivate' AND event_time BETWEEN end_call_ts - 3 AND end_call_ts + 3))
), windows AS (
  SELECT call_id, start_ts, end_call_ts, join_key, call_hour,
         max(CASE WHEN event_id = 'l_bearer_activate' THEN event_time END) AS activate_time,
         min(CASE WHEN event_id = 'l_bearer_deactivate' THEN event_time END) AS deactivate_time
  FROM hits GROUP BY call_id, start_ts, end_call_ts, join_key, call_hour
)
SELECT w.call_id, w.start_ts, w.end_call_ts, w.activate_time, w.deactivate_time,
       e.event_id, e.eci, e.msisdn, e.event_time, e.date_hour
FROM windows w JOIN ebs e ON w.join_key = e.msisdn AND w.call_hour = e.date_hour
  AND e.event_time BETWEEN w.activate_time AND w.deactivate_time
"""

DAY_ALL_PAIRS_DETECTION_SQL = """
WITH calls AS (
  SELECT call_id, start_ts, end_call_ts, part_date || '-' || CAST(part_hour AS VARCHAR) AS call_hour,
         CASE WHEN call_type = 'MT' THEN to_phone_enc ELSE from_phone_enc END AS join_key
  FROM sip_invite WHERE part_date = '2025-03-04'
), acts AS (
  SELECT calls.*, event_time AS activate_time FROM calls JOIN ebs ON join_key = msisdn
    AND call_hour = date_hour
    AND event_id = 'l_bearer_activate' AND event_time BETWEEN start_ts - 3 AND start_ts + 3
), pairs AS (
  SELECT acts.*, event_time AS deactivate_time FROM acts JOIN ebs ON join_key = msisdn
    AND call_hour = date_hour
    AND event_id = 'l_bearer_deactivate' AND event_time BETWEEN end_call_ts - 3 AND end_call_ts + 3
)
SELECT p.call_id, p.start_ts, p.end_call_ts, p.activate_time, p.deactivate_time,
       e.event_id, e.eci, e.msisdn, e.event_time, e.date_hour
FROM pairs p JOIN ebs e ON p.join_key = e.msisdn AND p.call_hour = e.date_hour
  AND e.event_time BETWEEN p.activate_time AND p.deactivate_time
"""

MARKER_OFFSET_PROFILE_SQL = """
WITH calls AS (
  SELECT DISTINCT call_id, start_ts, end_call_ts, part_date || '-' || CAST(part_hour AS VARCHAR) AS call_hour,
         CASE WHEN call_type = 'MT' THEN to_phone_enc ELSE from_phone_enc END AS join_key
  FROM sip_invite WHERE part_date = '2025-03-04'
), ends AS (
  SELECT *, 'l_bearer_activate' AS kind, start_ts AS anchor FROM calls
  UNION ALL SELECT *, 'l_bearer_deactivate', end_call_ts FROM calls
), nearest AS (
  SELECT e.call_id, e.start_ts, e.end_call_ts, e.call_hour, e.join_key, e.kind,
         arg_min(m.event_time - e.anchor, (abs(m.event_time - e.anchor), m.event_time - e.anchor)) AS offset
  FROM ends e JOIN ebs m ON m.msisdn = e.join_key AND m.date_hour = e.call_hour AND m.event_id = e.kind
    AND m.event_time BETWEEN e.anchor - 30 AND e.anchor + 30
  GROUP BY ALL
)
SELECT e.kind, n.offset, count(*) AS n_calls
FROM ends e LEFT JOIN nearest n ON e.call_id = n.call_id AND e.start_ts IS NOT DISTINCT FROM n.start_ts
  AND e.end_call_ts IS NOT DISTINCT FROM n.end_call_ts AND e.call_hour IS NOT DISTINCT FROM n.call_hour
  AND e.join_key IS NOT DISTINCT FROM n.join_key AND e.kind = n.kind
GROUP BY e.kind, n.offset
"""
