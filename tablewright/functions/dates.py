"""Mixed-format date parsing and date arithmetic."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_add,
    datediff,
    extract,
    last_day,
    lit,
    make_date,
    regexp_extract,
    when,
)

from tablewright.functions.columns import ColumnOrName, column

# yyyyMMdd with any suffix, and M/d/yyyy with no suffix. Both allow leading and trailing spaces.
COMPACT_DATE_PATTERN = r"\A *([0-9]{4})([0-9]{2})([0-9]{2})"
SLASHED_DATE_PATTERN = r"\A *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) *\z"


def parse_mixed_date(text: ColumnOrName) -> Column:
    """Parse dates like `20160131T000000` or `1/31/2016`. Returns null for invalid dates and other formats."""

    def parse_date(pattern: str, *groups: int) -> Column:
        year, month, day = (
            regexp_extract(column(text), pattern, group).try_cast("int")
            for group in groups
        )
        first_of_month = when(
            (year >= 1) & month.between(1, 12), make_date(year, month, lit(1))
        )
        return when(
            day.between(1, F.day(last_day(first_of_month))),
            date_add(first_of_month, day - 1),
        )

    return coalesce(
        parse_date(COMPACT_DATE_PATTERN, 1, 2, 3),
        parse_date(SLASHED_DATE_PATTERN, 3, 1, 2),
    )


def month_of_year(year_month: ColumnOrName) -> Column:
    """Extract the month from a yyyyMM number, ignoring its sign."""
    return F.abs(column(year_month) % 100).cast("int")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of 86,400-second days between two dates or timestamps, floored. Null if either is null."""
    elapsed = column(end).cast("timestamp_ntz") - column(start).cast("timestamp_ntz")
    truncated_days = extract(lit("day"), elapsed)
    return truncated_days - (elapsed < elapsed.cast("interval day")).cast("int")


def age_days(date: ColumnOrName, as_of: datetime.date) -> Column:
    """Return the days from `date` to `as_of`. The explicit as-of date keeps reruns reproducible."""
    return datediff(lit(as_of), column(date))
