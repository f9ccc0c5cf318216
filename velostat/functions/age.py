"""Rider age from the free-text birth year."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed integer, optionally followed by ".0" (a year stored as a float).
READABLE_YEAR = r"^[+-]?[0-9]+(\.0)?\z"


# White space trimmed from both ends: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def readable_birth_year(birth_year: Column) -> Column:
    """The birth year as a number, or NULL when the text cannot be read as one."""
    text = F.btrim(birth_year, F.lit(WHITE_SPACE))
    whole = F.when(text.endswith(".0"), F.substring(text, F.lit(1), F.length(text) - 2)).otherwise(text)
    return F.when(text.rlike(READABLE_YEAR), whole.try_cast("long"))


def rider_age(birth_year: Column, as_of_year: int | None = None) -> Column:
    """``as_of_year`` minus the readable birth year; 0 when it cannot be read.

    Ages are not clamped: implausible years give implausible ages.  The age does
    not depend on the trip's own date.  ``as_of_year`` defaults to this year.
    """
    if as_of_year is None:
        as_of_year = datetime.date.today().year
    age = (F.lit(int(as_of_year)).cast("long") - readable_birth_year(birth_year)).try_cast("int")
    return F.coalesce(age, F.lit(0))
