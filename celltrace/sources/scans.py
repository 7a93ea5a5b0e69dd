"""Source-side slices of the inputs the cell detection needs.

The filters are plain column predicates on the declared types, so Spark pushes
them into the Parquet scan (and prunes partitions when the table is
partitioned) and only the needed columns are read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALL_SCAN_COLUMNS = ["call_id", "start_ts", "end_call_ts", "call_type", "to_phone_enc", "from_phone_enc"]
EVENT_SCAN_COLUMNS = ["event_id", "msisdn", "eci", "event_time", "date_hour"]


def event_hour_label(date: str, hour: int | str) -> str:
    """The filed-hour label of a date and hour: ``2025-03-04-10``, the hour unpadded."""
    return f"{date}-{int(hour)}"


def day_hour_labels(date: str) -> list[str]:
    return [event_hour_label(date, h) for h in range(24)]


def calls_in_partition(calls: DataFrame, date: str, hour: int | str) -> DataFrame:
    """Call rows filed under one date and hour; the hour compares as a number."""
    return calls.where((F.col("part_date") == F.lit(date)) & (F.col("part_hour") == F.lit(int(hour))))


def calls_on_day(calls: DataFrame, date: str) -> DataFrame:
    return calls.where(F.col("part_date") == F.lit(date))


def events_in_hours(events: DataFrame, labels: Iterable[str]) -> DataFrame:
    """Events filed under any of the given ``date_hour`` labels, compared exactly."""
    labels = list(labels)
    if len(labels) == 1:
        return events.where(F.col("date_hour") == F.lit(labels[0]))
    return events.where(F.col("date_hour").isin(labels))


def scan_calls_partition(calls: DataFrame, date: str, hour: int | str) -> DataFrame:
    """The six call columns the detection needs, for one filing date and hour."""
    return calls_in_partition(calls, date, hour).select(*CALL_SCAN_COLUMNS)


def scan_event_hour(events: DataFrame, date_hour: str) -> DataFrame:
    """The five event columns the detection needs, for one filed hour."""
    return events_in_hours(events, [date_hour]).select(*EVENT_SCAN_COLUMNS)
