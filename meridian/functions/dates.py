"""Date parsing and date arithmetic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meridian.functions.text import ColumnOrName, _col


def days_in_month(year: Column, month: Column) -> Column:
    """Length of the month in the proleptic Gregorian calendar."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (F.when(month == 2, F.when(leap, 29).otherwise(28))
             .when(month.isin(4, 6, 9, 11), 30).otherwise(31))


def parse_int_date(c: ColumnOrName) -> Column:
    """A ``yyyyMMdd`` integer as a date.

    Exactly eight digits forming a real calendar date give that date; 0,
    NULL, seven digits, negative numbers, month 13 or day 31 of a short month
    give NULL. Pure integer arithmetic: no text formatting or parsing per row.
    """
    v = _col(c).cast("int")
    year, month, day = F.floor(v / 10000).cast("int"), F.floor(v / 100) % 100, v % 100
    valid = (v.between(10000000, 99999999) & month.between(1, 12) & (day >= 1)
             & (day <= days_in_month(year, month)))
    return F.when(valid, F.make_date(year, month.cast("int"), day.cast("int")))


def null_future_date(c: ColumnOrName, as_of) -> Column:
    """NULL for dates after ``as_of``; no lower bound."""
    value = _col(c)
    return F.when(value <= F.lit(as_of), value)


def month_start(c: ColumnOrName) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def completed_years(birthday: ColumnOrName, as_of) -> Column:
    """Whole years between ``birthday`` and ``as_of`` (age on that day)."""
    b = _col(birthday)
    return F.floor(F.months_between(F.lit(as_of), b) / F.lit(12)).cast("int")
