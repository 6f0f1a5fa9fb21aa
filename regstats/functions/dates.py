"""Date and period rules as JVM column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regstats.functions.numbers import strip_space

# Date layouts found in workbook cells, tried in this order.
SHEET_DATE_LAYOUTS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z", "yyyy-MM-dd HH:mm:ss"),
    (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z", "dd-MM-yyyy"),
)


def sheet_date(c: Column) -> Column:
    """Trimmed text as a date in one of the sheet layouts; null if none fits.

    The layout is checked by pattern first, so a date that does not exist in the
    calendar (such as 2023-02-30) gives null instead of being rolled over.
    """
    t = strip_space(c)
    out = None
    for pattern, fmt in SHEET_DATE_LAYOUTS:
        parsed = F.to_date(F.try_to_timestamp(t, F.lit(fmt)))
        out = (F.when(t.rlike(pattern), parsed) if out is None else out.when(t.rlike(pattern), parsed))
    return out


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def period_to_date(p: Column) -> Column:
    """'YYYYMM' text to the first day of that month; null when malformed."""
    return F.when(
        p.rlike(r"^[0-9]{4}(0[1-9]|1[0-2])\z"), F.to_date(F.concat(p, F.lit("01")), "yyyyMMdd")
    )


def date_to_period(d: Column) -> Column:
    return F.date_format(d, "yyyyMM")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a local (time-zone-free) timestamp.

    Used to sort landing times descending inside ``min_by`` keys; no session
    time zone is involved, so the order is the same on every cluster.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts.cast("timestamp_ntz"))
