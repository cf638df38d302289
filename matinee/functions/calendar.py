"""Calendar arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc`` and Python ``datetime`` literals are converted using the session time zone, which shifts
times that fall into a daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Convert a Python datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp and timestamp.isoformat(" ")).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Convert a Python timedelta to a day-time interval literal."""
    return F.make_dt_interval(days=F.lit(duration.days), secs=F.lit(duration.seconds))


def first_of_month(timestamp: datetime, month_offset: int = 0) -> datetime:
    """Truncate a Python datetime to the start of its month and add ``month_offset`` months."""
    year, month = divmod(timestamp.year * 12 + timestamp.month - 1 + month_offset, 12)
    return datetime(year, month + 1, 1)


def month_start(timestamp: Column | str) -> Column:
    return F.trunc(F.to_date(timestamp), "month").cast("timestamp_ntz")


def hour_start(timestamp: Column | str) -> Column:
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days between two timestamps, ignoring the time of day."""
    return F.datediff(F.to_date(end), F.to_date(start))


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of month boundaries crossed between two timestamps."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
