"""Date expressions used by the seasonal and as-of operators."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_week(col: Column | str) -> Column:
    """ISO 8601 week number (1-53) of a date."""
    return F.weekofyear(col)


def year_ago(col: Column | str) -> Column:
    """Same month and day one year earlier; 29 February becomes 1 March."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_add(F.make_date(F.year(c) - 1, F.month(c), F.lit(1)), F.dayofmonth(c) - 1)


def minus_years(day: dt.date, years: int) -> dt.date:
    """``day`` minus whole years; 29 February maps to 1 March."""
    first = dt.date(day.year - years, day.month, 1)
    return first + dt.timedelta(days=day.day - 1)


def minus_months(day: dt.date, months: int) -> dt.date:
    """``day`` minus whole months, the day clipped to the month's end."""
    index = day.year * 12 + (day.month - 1) - months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(day.day, last))


def seasonal_window(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """First day and the day after the five calendar years before ``as_of``'s year."""
    return dt.date(as_of.year - 5, 1, 1), dt.date(as_of.year, 1, 1)
