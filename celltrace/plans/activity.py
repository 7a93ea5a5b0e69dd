"""Subscriber and call activity reports over the raw tables.

Counting jobs pre-aggregate at the finest grain they need (for example
(subscriber, call) before (subscriber)), so distinct counts never hold a
whole group in memory and a hot subscriber is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltrace.functions.phones import normalize_phone, subscriber_key
from celltrace.operators.bearer import bearer_markers
from celltrace.operators.dealing import dealt, tasks_for
from celltrace.operators.ordered import BUCKET_SECONDS, latest_value, next_row
from celltrace.operators.range_join import interval_join, levels_for
from celltrace.schemas import ACTIVATE
from celltrace.sources import lake


def direction() -> F.Column:
    """``MO`` or ``MT`` when the call type is exactly that, else ``OTHER``."""
    ct = F.col("call_type")
    return F.when(ct == "MO", "MO").when(ct == "MT", "MT").otherwise("OTHER")


# ------------------------------------------------------------------ events

def subscriber_hourly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct cells per subscriber and filed hour."""
    ev = lake.read_events(spark, data_dir).where(F.col("msisdn").isNotNull()).select("msisdn", "date_hour", "eci")
    per_cell = dealt(ev, "msisdn", "date_hour").groupBy("msisdn", "date_hour", "eci").agg(F.count(F.lit(1)).alias("n"))
    return (per_cell.groupBy("msisdn", "date_hour")
            .agg(F.sum("n").cast("long").alias("n_events"), F.count("eci").alias("n_cells")))


def event_type_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per filed hour and event type."""
    return (lake.read_events(spark, data_dir).groupBy("date_hour", "event_id")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def top_subscribers_by_events(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` subscribers with the most events, ranked; ties by phone text."""
    counts = (lake.read_events(spark, data_dir).where(F.col("msisdn").isNotNull())
              .groupBy("msisdn").agg(F.count(F.lit(1)).alias("n_events")))
    top = counts.orderBy(F.desc("n_events"), F.asc("msisdn")).limit(n)
    # The window sees at most n rows: the limit above is a top-k, not a full sort.
    rank = F.row_number().over(Window.orderBy(F.desc("n_events"), F.asc("msisdn")))
    return top.select(rank.cast("int").alias("rank"), "msisdn", "n_events")


def subscriber_top_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber, the cell with most events (ties to the smallest cell id)."""
    per_cell = (lake.read_events(spark, data_dir)
                .where(F.col("msisdn").isNotNull() & F.col("eci").isNotNull())
                .groupBy("msisdn", "eci").agg(F.count(F.lit(1)).alias("n")))
    best = per_cell.groupBy("msisdn").agg(
        F.max(F.struct(F.col("n"), (-F.col("eci")).alias("neg_eci"))).alias("_top"),
        F.sum("n").cast("long").alias("n_events"))
    return best.select("msisdn", (-F.col("_top.neg_eci")).alias("top_eci"),
                       F.col("_top.n").alias("top_events"), "n_events")


def bearer_sessions(spark: SparkSession, data_dir: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Sessions from each subscriber's bearer activations to the next deactivation.

    Activation ``a`` ends at the least deactivation ``d >= a`` with no other
    activation in ``(a, d]``.  In the subscriber's distinct marker times,
    ordered by time with an activation before a deactivation at the same
    second, that is exactly the next marker when it is a deactivation; when
    the next marker is another activation the session has no end.  Sessions
    therefore never overlap: an event can only belong to the latest one that
    started, however long that lasts.
    """
    ev = lake.read_events(spark, data_dir).where("msisdn IS NOT NULL AND event_time IS NOT NULL")
    marks = (bearer_markers(ev).select("msisdn", F.col("event_time").alias("t"), F.when(F.col("event_id") == ACTIVATE, 0).otherwise(1).alias("kind"))
             .distinct())
    following = next_row(marks, "msisdn", "t", "kind", ["t", "kind"], "next", bucket=bucket_seconds)
    sessions = following.where("kind = 0").select("msisdn", F.col("t").alias("start_time"), F.when(F.col("next.kind") == 1, F.col("next.t")).alias("end_time"))
    # Starts and events in one order; at the same second the start comes first (an event's cell is its tie).
    per_cell = ev.groupBy("msisdn", F.col("event_time").alias("t"), "eci").agg(F.count(F.lit(1)).alias("n"))
    rows = per_cell.withColumn("tie", F.struct(F.lit(1).alias("kind"), "eci")).withColumn("session", F.lit(None).cast("struct<start_time: bigint, end_time: bigint>")).unionByName(
        sessions.select("msisdn", F.col("start_time").alias("t"), F.lit(None).cast("bigint").alias("eci"), F.lit(0).cast("bigint").alias("n"),
                        F.struct(F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("eci")).alias("tie"), F.struct("start_time", "end_time").alias("session")))
    inside = latest_value(rows, "msisdn", "t", "tie", F.col("session"), "latest", bucket_seconds).where("n > 0 AND t <= latest.end_time")
    counts = inside.groupBy("msisdn", F.col("latest.start_time").alias("start_time")).agg(
        F.sum("n").alias("n_events"), F.countDistinct("eci").alias("n_cells"))
    return (sessions.join(counts, ["msisdn", "start_time"], "left")
            .select("msisdn", "start_time", "end_time",
                    F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
                    F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_cells")))


# ------------------------------------------------------------------ calls

def call_kpis_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, calls, answered, failed and dropped calls per filing hour."""
    calls = lake.read_calls(spark, data_dir)
    per_call = calls.groupBy("part_date", "part_hour", "call_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("answer_ts").isNotNull().cast("int")).alias("answered"),
        F.max(F.coalesce((F.col("call_state") == "FAILED").cast("int"), F.lit(0))).alias("failed"),
        F.max(F.coalesce((F.col("stop_reason") == "DROP").cast("int"), F.lit(0))).alias("dropped"))
    ok = F.col("call_id").isNotNull()
    return per_call.groupBy("part_date", "part_hour").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.count("call_id").alias("n_calls"),
        F.sum(F.when(ok, F.col("answered")).otherwise(0)).cast("long").alias("n_answered"),
        F.sum(F.when(ok, F.col("failed")).otherwise(0)).cast("long").alias("n_failed"),
        F.sum(F.when(ok, F.col("dropped")).otherwise(0)).cast("long").alias("n_dropped"))


def calls_per_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per normalised subscriber phone, by direction."""
    calls = lake.read_calls(spark, data_dir)
    keyed = (calls.select(normalize_phone(subscriber_key()).alias("subscriber"), "call_id",
                          direction().alias("dir"))
             .where(F.col("subscriber").isNotNull()))
    per_call = keyed.groupBy("subscriber", "call_id").agg(
        *[F.max((F.col("dir") == d).cast("int")).alias(d) for d in ("MO", "MT", "OTHER")])
    return per_call.groupBy("subscriber").agg(
        F.count("call_id").alias("n_calls"),
        F.sum("MO").cast("long").alias("mo_calls"),
        F.sum("MT").cast("long").alias("mt_calls"),
        F.sum("OTHER").cast("long").alias("other_calls"))


def call_setup_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact time-to-ringing and time-to-answer statistics per direction, over distinct rows."""
    calls = lake.read_calls(spark, data_dir).distinct()
    ring = F.col("ringing_ts") - F.col("start_ts")
    answer = F.col("answer_ts") - F.col("start_ts")
    return calls.groupBy(direction().alias("direction")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(ring).cast("double").alias("avg_ring_delay"),
        F.max(ring).alias("max_ring_delay"),
        F.count("answer_ts").alias("n_answered"),
        F.avg(answer).cast("double").alias("avg_answer_delay"))


def overlapping_calls(spark: SparkSession, data_dir: str, bin_size: int = 300) -> DataFrame:
    """Pairs of calls of one subscriber whose spans share at least one second.

    Of two such calls, the one that starts later starts within the other's span.
    So spans meet starts in a range join: calls are compared with those that start
    while they run, and a span of any length, such as one with its end in
    milliseconds, costs a few hundred rows.

    Two calls with one span each meet once, so their pairs, which can be far more
    than the calls, are neither shuffled nor kept to find repeats.  Only pairs
    with a call that is on record with several spans can repeat.
    """
    calls = lake.read_calls(spark, data_dir)
    levels, tasks = levels_for(calls, F.col("start_ts"), F.col("end_call_ts"), bin_size), tasks_for(calls)
    rows = (calls.select(subscriber_key().alias("join_key"), "call_id", "start_ts", "end_call_ts")
            .where(F.col("join_key").isNotNull() & (F.col("end_call_ts") >= F.col("start_ts"))).repartition(tasks, "join_key", "call_id"))
    each = rows.groupBy("join_key", "call_id").agg(F.min("start_ts").alias("start_ts"), F.max("start_ts").alias("_last_start"),
                                                   F.min("end_call_ts").alias("end_call_ts"), F.max("end_call_ts").alias("_last_end"))
    one_span = (F.col("start_ts") == F.col("_last_start")) & (F.col("end_call_ts") == F.col("_last_end"))
    single = each.where(one_span).select(*rows.columns)
    several = rows.join(each.where(~one_span).select("join_key", "call_id"), ["join_key", "call_id"], "left_semi").select(*rows.columns).distinct()

    def meetings(spans: DataFrame, others: DataFrame) -> DataFrame:
        starts = others.select(F.col("join_key").alias("_key"), F.col("call_id").alias("_id"), F.col("start_ts").alias("_start"))
        return interval_join(spans, starts, on=[("join_key", "_key")], lo="start_ts", hi="end_call_ts", time="_start",
                             bin_size=bin_size, levels=levels, tasks=tasks).where("call_id != _id")

    pair = ["join_key", F.least("call_id", "_id").alias("call_id_a"), F.greatest("call_id", "_id").alias("call_id_b")]
    # Calls that start in the same second find each other; one of the two counts.
    once = meetings(single, single).where("start_ts < _start OR call_id < _id").select(*pair)
    repeated = meetings(several, single.unionByName(several)).select(*pair).unionByName(meetings(single, several).select(*pair))
    return once.unionByName(repeated.distinct())


# ------------------------------------------------------ expected-result SQL

SUBSCRIBER_HOURLY_EVENTS_SQL = """
SELECT msisdn, date_hour, count(*) AS n_events, count(DISTINCT eci) AS n_cells
FROM ebs WHERE msisdn IS NOT NULL GROUP BY msisdn, date_hour
"""

EVENT_TYPE_HOURLY_COUNTS_SQL = """
SELECT date_hour, event_id, count(*) AS n_rows FROM ebs GROUP BY date_hour, event_id
"""

TOP_SUBSCRIBERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, msisdn) AS INTEGER) AS rank, msisdn, n_events
FROM (SELECT msisdn, count(*) AS n_events FROM ebs WHERE msisdn IS NOT NULL GROUP BY msisdn)
ORDER BY n_events DESC, msisdn LIMIT 20
"""

SUBSCRIBER_TOP_CELL_SQL = """
WITH c AS (
  SELECT msisdn, eci, count(*) AS n FROM ebs
  WHERE msisdn IS NOT NULL AND eci IS NOT NULL GROUP BY msisdn, eci
), r AS (
  SELECT *, row_number() OVER (PARTITION BY msisdn ORDER BY n DESC, eci) AS rn,
         sum(n) OVER (PARTITION BY msisdn) AS total FROM c
)
SELECT msisdn, eci AS top_eci, n AS top_events, CAST(total AS BIGINT) AS n_events FROM r WHERE rn = 1
"""

CALL_KPIS_HOURLY_SQL = """
SELECT part_date, part_hour, count(*) AS n_rows, count(DISTINCT call_id) AS n_calls,
       count(DISTINCT CASE WHEN answer_ts IS NOT NULL THEN call_id END) AS n_answered,
       count(DISTINCT CASE WHEN call_state = 'FAILED' THEN call_id END) AS n_failed,
       count(DISTINCT CASE WHEN stop_reason = 'DROP' THEN call_id END) AS n_dropped
FROM sip_invite GROUP BY part_date, part_hour
"""

CALLS_PER_SUBSCRIBER_SQL = """
WITH k AS (
  SELECT call_id, call_type,
         regexp_replace(regexp_replace(regexp_replace(
           CASE WHEN call_type = 'MT' THEN to_phone_enc ELSE from_phone_enc END,
           '^\\s+|\\s+$', '', 'g'), '^\\+', ''), '^0+', '') AS s
  FROM sip_invite
)
SELECT s AS subscriber, count(DISTINCT call_id) AS n_calls,
       count(DISTINCT CASE WHEN call_type = 'MO' THEN call_id END) AS mo_calls,
       count(DISTINCT CASE WHEN call_type = 'MT' THEN call_id END) AS mt_calls,
       count(DISTINCT CASE WHEN call_type IS NULL OR call_type NOT IN ('MO', 'MT') THEN call_id END)
         AS other_calls
FROM k WHERE s IS NOT NULL AND s <> '' GROUP BY s
"""

CALL_SETUP_TIMES_SQL = """
WITH d AS (SELECT DISTINCT * FROM sip_invite)
SELECT CASE WHEN call_type = 'MO' THEN 'MO' WHEN call_type = 'MT' THEN 'MT' ELSE 'OTHER' END AS direction,
       count(*) AS n_rows, avg(ringing_ts - start_ts) AS avg_ring_delay,
       max(ringing_ts - start_ts) AS max_ring_delay, count(answer_ts) AS n_answered,
       avg(answer_ts - start_ts) AS avg_answer_delay
FROM d GROUP BY 1
"""

OVERLAPPING_CALLS_SQL = """
WITH s AS (
  SELECT DISTINCT CASE WHEN call_type = 'MT' THEN to_phone_enc ELSE from_phone_enc END AS join_key,
         call_id, start_ts, end_call_ts
  FROM sip_invite WHERE end_call_ts >= start_ts
)
SELECT DISTINCT a.join_key, a.call_id AS call_id_a, b.call_id AS call_id_b
FROM s a JOIN s b ON a.join_key = b.join_key AND a.call_id < b.call_id
  AND a.start_ts <= b.end_call_ts AND b.start_ts <= a.end_call_ts
"""

BEARER_SESSIONS_SQL = """
WITH m AS (
  SELECT DISTINCT msisdn, event_id, event_time FROM ebs
  WHERE msisdn IS NOT NULL AND event_time IS NOT NULL
    AND event_id IN ('l_bearer_activate', 'l_bearer_deactivate')
), a AS (
  SELECT msisdn, event_time AS start_time,
         lead(event_time) OVER (PARTITION BY msisdn ORDER BY event_time) AS next_start
  FROM m WHERE event_id = 'l_bearer_activate'
), s AS (
  SELECT a.msisdn, a.start_time,
         (SELECT min(d.event_time) FROM m d WHERE d.msisdn = a.msisdn AND d.event_id = 'l_bearer_deactivate'
            AND d.event_time >= a.start_time
            AND (a.next_start IS NULL OR d.event_time < a.next_start)) AS end_time
  FROM a
)
SELECT s.msisdn, s.start_time, s.end_time,
       count(e.msisdn) AS n_events, count(DISTINCT e.eci) AS n_cells
FROM s LEFT JOIN ebs e ON e.msisdn = s.msisdn AND e.event_time BETWEEN s.start_time AND s.end_time
GROUP BY s.msisdn, s.start_time, s.end_time
"""
