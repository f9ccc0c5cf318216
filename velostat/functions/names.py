"""File names and periods.

A monthly trip file is named ``YYYYMM-word-word.csv`` in lower case; the six
leading digits are the data month ("period") of every row in the file, whatever
the trip's own start time says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monthly trip file names: six digits, a dash, lower-case letters, a dash,
# lower-case letters and ".csv".  ``\z`` anchors at the very end of the text.
MONTHLY_FILE = r"[0-9]{6}-[a-z]+-[a-z]+\.csv"
MONTHLY_FILE_PATTERN = rf"^{MONTHLY_FILE}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_monthly_file(name: Column | str) -> Column:
    """True when ``name`` is the base name of a monthly trip file (case-sensitive)."""
    return F.coalesce(_col(name).rlike(MONTHLY_FILE_PATTERN), F.lit(False))


def period_of_monthly_file(name: Column | str) -> Column:
    """The ``YYYYMM`` period of a monthly file name: its first six characters."""
    return F.substring(_col(name), 1, 6)


def period_from_filename(name: Column | str) -> tuple[Column, Column, Column]:
    """(period, year, month) of any file name.

    period is the text before the first ``-`` (the whole name without one); year
    is its first four characters when they are four digits; month is the rest of
    the period when it is a non-empty run of digits.  Other cases give NULL.
    """
    period = F.substring_index(_col(name), "-", 1)
    head = F.substring(period, 1, 4)
    rest = F.substring(period, 5, 1 << 30)
    year = F.when(head.rlike(r"^[0-9]{4}\z"), head.try_cast("int"))
    month = F.when(rest.rlike(r"^[0-9]+\z"), rest.try_cast("int"))
    return period, year, month


def period_year(period: Column | str) -> Column:
    """Year of a ``YYYYMM`` period as an integer."""
    return F.substring(_col(period), 1, 4).try_cast("int")


def period_month(period: Column | str) -> Column:
    """Month (1-12) of a ``YYYYMM`` period as an integer."""
    return F.substring(_col(period), 5, 2).try_cast("int")


def month_start(period: Column | str) -> Column:
    """First day of the period's month as a date; NULL when the text is not a valid year and month."""
    year, month = period_year(period), period_month(period)
    return F.when(year.isNotNull() & month.between(1, 12), F.make_date(year, month, F.lit(1)))


def month_bounds(period: Column | str) -> tuple[Column, Column]:
    """The first instant of the period's month and of the following month (wall clock)."""
    first = month_start(period).cast("timestamp_ntz")
    return first, first + F.make_ym_interval(F.lit(0), F.lit(1))


def partition_date_values(period: Column | str) -> tuple[Column, Column, Column, Column]:
    """First day of the period's month and its (year, month, day) partition values."""
    day1 = month_start(period)
    return day1, F.year(day1), F.month(day1), F.dayofmonth(day1)
