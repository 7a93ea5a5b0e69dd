"""Hour and day labels of epoch-second times.

Labels are computed with integer arithmetic on the epoch, so they are UTC
whatever the session time zone is.  The hour in ``yyyy-MM-dd-H`` labels is
not padded, matching how events are filed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: str | Column, n: int) -> Column:
    """Exact integer floor division of a long column, also for negative values."""
    x = _col(c)
    return (F.try_subtract(x, F.pmod(x, F.lit(n))) / F.lit(n)).cast("long")


def utc_day(epoch_seconds: str | Column) -> Column:
    """UTC date of an epoch-second time as ``yyyy-MM-dd`` text; NULL for times no date can name."""
    days = floor_div(epoch_seconds, SECONDS_PER_DAY).try_cast("int")
    return F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyy-MM-dd")


def utc_hour(epoch_seconds: str | Column) -> Column:
    """UTC hour of day (0-23) of an epoch-second time."""
    return floor_div(F.pmod(_col(epoch_seconds), F.lit(SECONDS_PER_DAY)), SECONDS_PER_HOUR)


def hour_label(epoch_seconds: str | Column) -> Column:
    """``yyyy-MM-dd-H`` label (hour unpadded) of an epoch-second time, in UTC."""
    return F.concat_ws("-", utc_day(epoch_seconds), utc_hour(epoch_seconds).cast("string"))


def filing_label(part_date: str | Column = "part_date", part_hour: str | Column = "part_hour") -> Column:
    """The event-hour label of a call's filing partition: date, a dash, the unpadded hour.

    NULL when either part is NULL, so such calls never meet any event hour.
    """
    return F.concat(_col(part_date), F.lit("-"), _col(part_hour).cast("string"))


def label_to_hour_index(label: str | Column) -> Column:
    """Whole hours since the epoch of a ``yyyy-MM-dd-H`` label (NULL if it does not parse)."""
    lab = _col(label)
    parts = F.regexp_extract(lab, r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})$", 1)
    hour = F.regexp_extract(lab, r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})$", 2)
    day = F.try_to_timestamp(parts, F.lit("yyyy-MM-dd")).cast("date")
    days = F.datediff(day, F.lit("1970-01-01").cast("date")).cast("long")
    return F.when(parts != "", days * 24 + hour.cast("long"))
