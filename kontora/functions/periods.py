"""Accounting periods named 'YYYY-MM', with 'YYYY-13' the year-end adjustment period."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-3])\z"
MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
# A period closes at 00:00 on this day of the following month.
CLOSE_DAY = 5


def is_period(p: Column) -> Column:
    return F.coalesce(p.rlike(PERIOD_PATTERN), F.lit(False))


def is_calendar_month(p: Column) -> Column:
    return F.coalesce(p.rlike(MONTH_PATTERN), F.lit(False))


def period_month_start(p: Column) -> Column:
    """First day of the period's month; 'YYYY-13' maps to December."""
    year = F.substring(p, 1, 4).cast("int")
    month = F.least(F.substring(p, 6, 2).cast("int"), F.lit(12))
    return F.make_date(year, month, F.lit(1))


def period_close(p: Column) -> Column:
    """Timestamp (no time zone) at which the period closes; NULL for other forms."""
    close_day = F.date_add(F.add_months(period_month_start(p), 1), CLOSE_DAY - 1)
    return F.when(is_period(p), F.to_timestamp_ntz(F.date_format(close_day, "yyyy-MM-dd")))


def previous_month(p: Column) -> Column:
    """'YYYY-MM' of the calendar month before a calendar-month period."""
    return F.date_format(F.add_months(period_month_start(p), -1), "yyyy-MM")
