"""Calendar helpers: weeks, months and the labels stamped on reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> Column:
    """A date literal from a ``date`` or an ISO string, or a date column."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def as_timestamp(value) -> Column:
    if isinstance(value, Column):
        return value.cast("timestamp")
    return F.to_timestamp(F.lit(str(value)))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def week_start(d: Column) -> Column:
    """Monday of the week (weeks run Monday to Sunday)."""
    return F.trunc(d, "week")


def weeks_between(end: Column, start: Column) -> Column:
    """Fractional weeks from ``start`` to ``end``."""
    return F.datediff(end, start).cast("double") / F.lit(7.0)


def whole_weeks(end_monday: Column, start_monday: Column) -> Column:
    """Whole weeks between two Mondays."""
    return (F.datediff(end_monday, start_monday) / F.lit(7)).cast("long")


def month_offset(d: Column, end: Column) -> Column:
    """1 for ``end``'s calendar month, 2 for the month before, and so on."""
    return (F.lit(12) * (F.year(end) - F.year(d)) + F.month(end) - F.month(d) + F.lit(1))


def trailing_window_start(end: Column, months: int = 12) -> Column:
    """Last day of the month ``months`` months before ``end``'s month.

    Dates strictly after it, up to ``end``, cover ``end``'s month and the
    ``months - 1`` before it, with calendar arithmetic (leap days and
    December ends included).
    """
    return F.last_day(F.add_months(end, -months))


def model_version_label(country: Column, obs_end: Column, weeks: int = 12) -> Column:
    """``ML_{country}_v2.0_01JAN2019_{d}{MON}{yyyy}_PP_{weeks}Weeks``; day unpadded."""
    return F.concat(
        F.lit("ML_"), country, F.lit("_v2.0_01JAN2019_"),
        F.date_format(obs_end, "d"), F.upper(F.date_format(obs_end, "MMM")),
        F.date_format(obs_end, "yyyy"), F.lit(f"_PP_{weeks}Weeks"))


def period_label(d: Column, days: int = 180) -> Column:
    """``YYYY-MM-DD to YYYY-MM-DD`` from ``days`` before ``d`` to ``d``."""
    return F.concat_ws(" to ", F.date_format(F.date_sub(d, days), "yyyy-MM-dd"),
                       F.date_format(d, "yyyy-MM-dd"))
