"""Data-quality checks and clean-up of the raw call and event tables.

These jobs size and fix the problems the cell detection is sensitive to:
phone spellings, repeated rows, late filing, unknown event types and calls
that break the detection's assumptions.  Each is a single aggregation pass
(partial aggregation before the shuffle), so a hot key only costs one
pre-aggregated row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace import schemas
from celltrace.functions.clock import floor_div, hour_label, label_to_hour_index, utc_day, utc_hour
from celltrace.functions.phones import is_canonical_phone, normalize_phone, phone_format, subscriber_key
from celltrace.operators.bearer import bearer_markers
from celltrace.operators.dealing import dealt
from celltrace.operators.tables import write_table
from celltrace.session import materialize, table_location
from celltrace.plans.detection import DEFAULT_DATE, DEFAULT_HOUR
from celltrace.sources import lake, scans


# ------------------------------------------------------------------ phones

def normalize_phone_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw phone spelling in calls and events with its normalised form."""
    calls = lake.read_calls(spark, data_dir)
    events = lake.read_events(spark, data_dir)
    raw = (calls.select(F.col("to_phone_enc").alias("raw"))
           .unionAll(calls.select(F.col("from_phone_enc").alias("raw")))
           .unionAll(events.select(F.col("msisdn").alias("raw")))
           .where(F.col("raw").isNotNull()).distinct())
    return raw.select("raw", normalize_phone("raw").alias("normalized"))


def phone_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How phone numbers are spelled in each phone column."""
    calls = lake.read_calls(spark, data_dir)
    events = lake.read_events(spark, data_dir)
    values = (calls.select(F.lit("sip_invite.to_phone_enc").alias("source"), F.col("to_phone_enc").alias("v"))
              .unionAll(calls.select(F.lit("sip_invite.from_phone_enc"), F.col("from_phone_enc")))
              .unionAll(events.select(F.lit("ebs.msisdn"), F.col("msisdn"))))
    return (values.groupBy("source", phone_format("v").alias("format"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def subscriber_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call row with the phone of the subscriber whose events belong to it."""
    calls = lake.read_calls(spark, data_dir)
    return calls.select("call_id", "call_type", subscriber_key().alias("join_key"))


def imsi_msisdn_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """SIM identities seen with more than one phone spelling or number."""
    pairs = (lake.read_events(spark, data_dir)
             .where(F.col("imsi").isNotNull() & F.col("msisdn").isNotNull())
             .select("imsi", "msisdn").distinct())
    return (pairs.groupBy("imsi")
            .agg(F.count(F.lit(1)).alias("n_raw"),
                 F.countDistinct(normalize_phone("msisdn")).alias("n_numbers"))
            .where((F.col("n_raw") >= 2) | (F.col("n_numbers") >= 2)))


# ------------------------------------------------------------------ events

def filter_bearer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the bearer activations and deactivations, all columns unchanged."""
    return bearer_markers(lake.read_events(spark, data_dir))


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event row once (NULL equal to NULL, text exact)."""
    return lake.read_events(spark, data_dir).distinct()


def event_duplicates_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and extra copies per filed hour."""
    counted = dealt(lake.read_events(spark, data_dir), *schemas.EVENT_COLUMNS).groupBy(*schemas.EVENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"))
    return (counted.groupBy("date_hour")
            .agg(F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
            .withColumn("n_extra", F.col("n_rows") - F.col("n_distinct")))


def late_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events filed under another hour than the one they happened in, with the lag in hours."""
    ev = (lake.read_events(spark, data_dir)
          .where(F.col("event_time").isNotNull() & F.col("date_hour").isNotNull())
          .select("date_hour", hour_label("event_time").alias("event_hour"),
                  floor_div("event_time", 3600).alias("_event_hour_index")))
    return (ev.where(F.col("date_hour") != F.col("event_hour"))
            .groupBy("date_hour", "event_hour")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("_event_hour_index").alias("_ei"))
            .select("date_hour", "event_hour", "n_rows",
                    (label_to_hour_index("date_hour") - F.col("_ei")).alias("hours_late")))


EVENT_RULES = ["null_msisdn", "bad_msisdn", "unknown_event", "null_imsi", "null_eci", "late"]


def event_rule_flags(events: DataFrame) -> dict[str, F.Column]:
    """One boolean column per data rule an event row can break."""
    et = F.col("event_time")
    return {
        "null_msisdn": F.col("msisdn").isNull(),
        "bad_msisdn": F.col("msisdn").isNotNull() & ~is_canonical_phone("msisdn"),
        "unknown_event": F.col("event_id").isNull() | ~F.col("event_id").isin(*schemas.KNOWN_EVENT_TYPES),
        "null_imsi": F.col("imsi").isNull(),
        "null_eci": F.col("eci").isNull(),
        "late": et.isNotNull() & ~F.col("date_hour").eqNullSafe(hour_label(et)),
    }


def validate_events(spark: SparkSession, data_dir: str, quarantine: bool = True) -> DataFrame:
    """Per filed hour, how many events break each rule (a row may break several).

    With ``quarantine``, rows breaking a rule other than ``late`` are written
    to the ``events_quarantine`` table, and ``events_clean`` is published as a
    view of the other rows: the clean data is not copied.
    """
    ev = lake.read_events(spark, data_dir)
    if quarantine:
        clean, bad = split_events(ev)
        write_table(bad, "events_quarantine", table_location(spark, "events_quarantine"))
        clean.createOrReplaceTempView("events_clean")
    flags = event_rule_flags(ev)
    counts = ev.groupBy("date_hour").agg(
        *[F.sum(F.when(c, 1).otherwise(0)).cast("long").alias(r) for r, c in flags.items()])
    return (counts.unpivot(["date_hour"], EVENT_RULES, "rule", "n_rows")
            .where(F.col("n_rows") > 0))


def split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): rows breaking any rule other than late go to quarantine."""
    flags = event_rule_flags(events)
    bad = F.lit(False)
    for r, c in flags.items():
        if r != "late":
            bad = bad | F.coalesce(c, F.lit(False))
    return events.where(~bad), events.where(bad)


# ------------------------------------------------------------------ calls

def dedupe_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current version per call: the row with the latest end time (NULL lowest)."""
    calls = lake.read_calls(spark, data_dir)
    others = [c for c in schemas.CALL_COLUMNS if c not in ("call_id", "end_call_ts")]
    # Struct ordering compares end_call_ts first, NULL below any value; the
    # remaining fields only make the pick among tied rows deterministic.
    best = calls.groupBy("call_id").agg(F.max(F.struct("end_call_ts", *others)).alias("_best"))
    return best.select("call_id", *[F.col(f"_best.{c}").alias(c) for c in schemas.CALL_COLUMNS[1:]])


CALL_RULES = ["bad_call_type", "no_subscriber", "missing_end", "end_before_start", "misfiled",
              "duplicate_row", "conflicting_versions"]


def call_rule_flags() -> dict[str, F.Column]:
    """Row-level rules of a call record (repeat rules need the whole table)."""
    key = subscriber_key()
    start, end = F.col("start_ts"), F.col("end_call_ts")
    return {
        "bad_call_type": F.col("call_type").isNull() | ~F.col("call_type").isin("MO", "MT"),
        "no_subscriber": key.isNull() | key.rlike(r"^\s*$"),
        "missing_end": end.isNull(),
        "end_before_start": F.coalesce(end < start, F.lit(False)),
        "misfiled": start.isNotNull() & ~(F.col("part_date").eqNullSafe(utc_day(start))
                                          & F.col("part_hour").eqNullSafe(utc_hour(start))),
    }


def call_flags(calls: DataFrame) -> DataFrame:
    """Distinct call rows with their copy count and one boolean column per rule."""
    rows = calls.groupBy(*schemas.CALL_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    flags = call_rule_flags()
    flagged = rows.select("*", *[c.alias(r) for r, c in flags.items()],
                          (F.col("_copies") > 1).alias("duplicate_row"))
    versions = rows.groupBy("call_id").agg((F.count(F.lit(1)) > 1).alias("conflicting_versions"))
    return flagged.join(versions, "call_id", "left")


def validate_calls(spark: SparkSession, data_dir: str, quarantine: bool = True) -> DataFrame:
    """Each (call_id, rule) broken by at least one row of that call.

    With ``quarantine``, every copy of a flagged row is written with its rules
    to the ``calls_quarantine`` table, and ``calls_clean`` is published as a
    view of the other rows: the clean data is not copied.
    """
    flagged = call_flags(lake.read_calls(spark, data_dir))
    if quarantine:
        # Both outputs need the flagged rows: store them once in the shared
        # folder instead of grouping the call table twice.
        flagged = materialize(flagged)
        clean, bad = split_flagged(flagged)
        write_table(bad, "calls_quarantine", table_location(spark, "calls_quarantine"))
        clean.createOrReplaceTempView("calls_clean")
    rules = F.array(*[F.when(F.col(r), F.lit(r)) for r in CALL_RULES])
    return (flagged.select("call_id", F.explode(F.array_compact(rules)).alias("rule"))
            .distinct())


def split_flagged(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) call rows from the output of ``call_flags``; every copy of a flagged row is quarantined."""
    bad = F.lit(False)
    for r in CALL_RULES:
        bad = bad | F.coalesce(F.col(r), F.lit(False))
    expanded = flagged.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    cols = schemas.CALL_COLUMNS
    return (expanded.where(~bad).select(*cols),
            expanded.where(bad).select(*cols, F.array_compact(F.array(
                *[F.when(F.col(r), F.lit(r)) for r in CALL_RULES])).alias("rules")))


def preview_calls(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` call rows ordered by all 14 columns, NULLs first: a repeatable sample."""
    calls = lake.read_calls(spark, data_dir)
    return calls.orderBy(*[F.col(c).asc_nulls_first() for c in schemas.CALL_COLUMNS]).limit(n)


def scan_calls_partition(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE,
                         hour: int = DEFAULT_HOUR) -> DataFrame:
    """The six call columns the detection needs, for one filing date and hour."""
    return scans.scan_calls_partition(lake.read_calls(spark, data_dir), date, hour)


def scan_event_hour(spark: SparkSession, data_dir: str,
                    date_hour: str = scans.event_hour_label(DEFAULT_DATE, DEFAULT_HOUR)) -> DataFrame:
    """The five event columns the detection needs, for one filed hour."""
    return scans.scan_event_hour(lake.read_events(spark, data_dir), date_hour)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full row counts of the five raw input tables."""
    tables = [("sip_invite", lake.read_calls), ("ebs", lake.read_events),
              ("call_csv_lines", lake.read_csv_lines), ("user_profiles", lake.read_users),
              ("user_updates", lake.read_user_updates)]
    out = None
    for name, reader in tables:
        c = reader(spark, data_dir).groupBy().agg(F.count(F.lit(1)).alias("n_rows")) \
            .select(F.lit(name).alias("table_name"), "n_rows")
        out = c if out is None else out.unionAll(c)
    return out


# ------------------------------------------------------ expected-result SQL

PHONE_NORMALIZATION_SQL = """
WITH raw AS (
  SELECT to_phone_enc AS raw FROM sip_invite UNION SELECT from_phone_enc FROM sip_invite
  UNION SELECT msisdn FROM ebs
), cleaned AS (
  SELECT raw, regexp_replace(regexp_replace(regexp_replace(raw, '^\\s+|\\s+$', '', 'g'), '^\\+', ''),
                             '^0+', '') AS v
  FROM raw WHERE raw IS NOT NULL
)
SELECT raw, CASE WHEN v = '' THEN NULL ELSE v END AS normalized FROM cleaned
"""

SUBSCRIBER_KEY_SQL = """
SELECT call_id, call_type,
       CASE WHEN call_type = 'MT' THEN to_phone_enc ELSE from_phone_enc END AS join_key
FROM sip_invite
"""

BEARER_EVENTS_SQL = """
SELECT * FROM ebs WHERE event_id IN ('l_bearer_activate', 'l_bearer_deactivate')
"""

DISTINCT_EVENTS_SQL = "SELECT DISTINCT * FROM ebs"

EVENT_DUPLICATES_BY_HOUR_SQL = """
WITH d AS (SELECT DISTINCT * FROM ebs)
SELECT a.date_hour, a.n_rows, b.n_distinct, a.n_rows - b.n_distinct AS n_extra
FROM (SELECT date_hour, count(*) AS n_rows FROM ebs GROUP BY date_hour) a
JOIN (SELECT date_hour, count(*) AS n_distinct FROM d GROUP BY date_hour) b
  ON a.date_hour IS NOT DISTINCT FROM b.date_hour
"""

CALL_PARTITION_SCAN_SQL = """
SELECT call_id, start_ts, end_call_ts, call_type, to_phone_enc, from_phone_enc
FROM sip_invite WHERE part_date = '2025-03-04' AND part_hour = 10
"""

EVENT_HOUR_SCAN_SQL = """
SELECT event_id, msisdn, eci, event_time, date_hour FROM ebs WHERE date_hour = '2025-03-04-10'
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'sip_invite' AS table_name, count(*) AS n_rows FROM sip_invite
UNION ALL SELECT 'ebs', count(*) FROM ebs
UNION ALL SELECT 'call_csv_lines', count(*) FROM call_csv_lines
UNION ALL SELECT 'user_profiles', count(*) FROM user_profiles
UNION ALL SELECT 'user_updates', count(*) FROM user_updates
"""

PHONE_FORMAT_PROFILE_SQL = """
WITH v AS (
  SELECT 'sip_invite.to_phone_enc' AS source, to_phone_enc AS v FROM sip_invite
  UNION ALL SELECT 'sip_invite.from_phone_enc', from_phone_enc FROM sip_invite
  UNION ALL SELECT 'ebs.msisdn', msisdn FROM ebs
), c AS (
  SELECT source, CASE
    WHEN v IS NULL THEN 'null'
    WHEN regexp_full_match(v, '\\+0[0-9]{10}') THEN 'canonical'
    WHEN regexp_full_match(v, '0[0-9]{10}') THEN 'no_plus'
    WHEN regexp_full_match(v, '[1-9][0-9]{9}') THEN 'no_zero'
    WHEN v <> regexp_replace(v, '^\\s+|\\s+$', '', 'g') AND (
         regexp_full_match(regexp_replace(v, '^\\s+|\\s+$', '', 'g'), '\\+0[0-9]{10}') OR
         regexp_full_match(regexp_replace(v, '^\\s+|\\s+$', '', 'g'), '0[0-9]{10}') OR
         regexp_full_match(regexp_replace(v, '^\\s+|\\s+$', '', 'g'), '[1-9][0-9]{9}')) THEN 'padded'
    ELSE 'other' END AS format
  FROM v
)
SELECT source, format, count(*) AS n_rows FROM c GROUP BY source, format
"""

DEDUPED_CALL_END_SQL = """
SELECT call_id, max(end_call_ts) AS end_call_ts FROM sip_invite GROUP BY call_id
"""

# Epoch seconds to the UTC filing labels, in DuckDB.
_DAY = "strftime(make_timestamp({t} * 1000000), '%Y-%m-%d')"
_HOUR = "hour(make_timestamp({t} * 1000000))"

CALL_RULE_VIOLATIONS_SQL = """
WITH r AS (
  SELECT *, count(*) AS copies FROM sip_invite GROUP BY ALL
), v AS (
  SELECT call_id, count(*) > 1 AS conflicting FROM r GROUP BY call_id
), f AS (
  SELECT r.call_id,
    r.call_type IS NULL OR r.call_type NOT IN ('MO', 'MT') AS bad_call_type,
    coalesce(regexp_full_match(CASE WHEN r.call_type = 'MT' THEN r.to_phone_enc ELSE r.from_phone_enc END,
                               '\\s*'), true) AS no_subscriber,
    r.end_call_ts IS NULL AS missing_end,
    coalesce(r.end_call_ts < r.start_ts, false) AS end_before_start,
    r.start_ts IS NOT NULL AND (r.part_date IS DISTINCT FROM """ + _DAY.format(t="r.start_ts") + """
      OR r.part_hour IS DISTINCT FROM """ + _HOUR.format(t="r.start_ts") + """) AS misfiled,
    r.copies > 1 AS duplicate_row, v.conflicting AS conflicting_versions
  FROM r JOIN v USING (call_id)
)
SELECT DISTINCT call_id, 'bad_call_type' AS rule FROM f WHERE bad_call_type
UNION SELECT call_id, 'no_subscriber' FROM f WHERE no_subscriber
UNION SELECT call_id, 'missing_end' FROM f WHERE missing_end
UNION SELECT call_id, 'end_before_start' FROM f WHERE end_before_start
UNION SELECT call_id, 'misfiled' FROM f WHERE misfiled
UNION SELECT call_id, 'duplicate_row' FROM f WHERE duplicate_row
UNION SELECT call_id, 'conflicting_versions' FROM f WHERE conflicting_versions
"""

_EVENT_LABEL = (_DAY.format(t="event_time") + " || '-' || CAST(" + _HOUR.format(t="event_time")
                + " AS VARCHAR)")

EVENT_RULE_COUNTS_SQL = """
WITH f AS (
  SELECT date_hour,
    msisdn IS NULL AS null_msisdn,
    msisdn IS NOT NULL AND NOT regexp_full_match(msisdn, '\\+0[0-9]{10}') AS bad_msisdn,
    event_id IS NULL OR event_id NOT IN ('l_bearer_activate', 'request', 'l_bearer_deactivate',
                                         'l_handover', 'l_tau') AS unknown_event,
    imsi IS NULL AS null_imsi, eci IS NULL AS null_eci,
    event_time IS NOT NULL AND date_hour IS DISTINCT FROM """ + _EVENT_LABEL + """ AS late
  FROM ebs
), u AS (
  SELECT date_hour, 'null_msisdn' AS rule FROM f WHERE null_msisdn
  UNION ALL SELECT date_hour, 'bad_msisdn' FROM f WHERE bad_msisdn
  UNION ALL SELECT date_hour, 'unknown_event' FROM f WHERE unknown_event
  UNION ALL SELECT date_hour, 'null_imsi' FROM f WHERE null_imsi
  UNION ALL SELECT date_hour, 'null_eci' FROM f WHERE null_eci
  UNION ALL SELECT date_hour, 'late' FROM f WHERE late
)
SELECT date_hour, rule, count(*) AS n_rows FROM u GROUP BY date_hour, rule
"""

LATE_EVENT_PROFILE_SQL = """
WITH e AS (
  SELECT date_hour, """ + _EVENT_LABEL + """ AS event_hour, event_time // 3600 AS event_hour_index
  FROM ebs WHERE event_time IS NOT NULL AND date_hour IS NOT NULL
)
SELECT date_hour, event_hour, count(*) AS n_rows,
       CAST(epoch(TRY_CAST(left(date_hour, 10) AS DATE)) // 3600
            + TRY_CAST(substr(date_hour, 12) AS BIGINT) - min(event_hour_index) AS BIGINT) AS hours_late
FROM e WHERE date_hour <> event_hour GROUP BY date_hour, event_hour
"""

IMSI_MSISDN_MISMATCH_SQL = """
WITH p AS (
  SELECT DISTINCT imsi, msisdn,
    nullif(regexp_replace(regexp_replace(regexp_replace(msisdn, '^\\s+|\\s+$', '', 'g'), '^\\+', ''),
                          '^0+', ''), '') AS number
  FROM ebs WHERE imsi IS NOT NULL AND msisdn IS NOT NULL
)
SELECT imsi, count(*) AS n_raw, count(DISTINCT number) AS n_numbers FROM p GROUP BY imsi
HAVING count(*) >= 2 OR count(DISTINCT number) >= 2
"""

FIRST_CALLS_IN_COLUMN_ORDER_SQL = """
SELECT * FROM sip_invite
ORDER BY call_id NULLS FIRST, start_ts NULLS FIRST, response_ts NULLS FIRST, ringing_ts NULLS FIRST,
  answer_ts NULLS FIRST, end_call_ts NULLS FIRST, stop_method NULLS FIRST, stop_reason NULLS FIRST,
  to_phone_enc NULLS FIRST, from_phone_enc NULLS FIRST, call_state NULLS FIRST, call_type NULLS FIRST,
  part_date NULLS FIRST, part_hour NULLS FIRST
LIMIT 5
"""
