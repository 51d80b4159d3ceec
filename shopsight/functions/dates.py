"""Date and time expressions.

Invoice times are zone-less (``timestamp_ntz``); every expression here keeps
them zone-less so results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def timestamp_ntz(value: str | dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal, e.g. ``timestamp_ntz("2011-12-10")``."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def invoice_period(ts: Column | str) -> Column:
    """Year and month of a timestamp as ``yyyy-MM`` text."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM")


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month, as a date.

    ``trunc`` returns a date, unlike ``date_trunc`` which would turn a
    zone-less timestamp into a zoned one.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(col.cast("date"), "month")


def cohort_index(month: Column | str, cohort_month: Column | str) -> Column:
    """Calendar month number of ``month`` counted from ``cohort_month`` (1 = same month).

    12 x year difference + month difference + 1; the day of month is ignored.
    """
    m = F.col(month) if isinstance(month, str) else month
    c = F.col(cohort_month) if isinstance(cohort_month, str) else cohort_month
    return ((F.year(m) - F.year(c)) * 12 + (F.month(m) - F.month(c)) + 1).cast("int")


def elapsed_days(ts: Column | str, snapshot: Column) -> Column:
    """Whole 24-hour days from ``ts`` to ``snapshot``, rounded down.

    Exact integer arithmetic on microseconds: 12 hours gives 0 and minus
    12 hours gives -1 (``datediff`` would count calendar-date changes
    instead, and a truncating division would give 0 for negative spans).
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.timestamp_diff("MICROSECOND", col, snapshot)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("bigint")


def month_label(month: Column | str) -> Column:
    """Short English label of a month, such as ``Dec '10``."""
    col = F.col(month) if isinstance(month, str) else month
    return F.date_format(col, "MMM ''yy")
