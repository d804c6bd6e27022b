"""Date helpers. The as-of date is always passed in, never read from the system clock."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, lit, trunc, when

from creditloom.functions.numbers import as_column


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    """Date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @classmethod
    def months_before(cls, as_of: date, months: int) -> "Period":
        """Return the last ``months`` complete calendar months before the month of ``as_of``."""
        return cls(month_start(as_of, -months), month_start(as_of))

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    @property
    def weeks(self) -> int:
        """Number of Monday-to-Sunday weeks that overlap the period."""
        return (self.start.weekday() + self.days + 6) // 7

    def holds(self, date_col: Column | str) -> Column:
        """Return whether a date or timestamp is in the period, as a range filter that supports predicate pushdown."""
        value = as_column(date_col)
        return (value >= date_literal(self.start)) & (value < date_literal(self.end))


def date_literal(day: date) -> Column:
    """Return a date literal that is independent of time zone."""
    return lit(day.isoformat()).cast("date")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(as_column(date_col).cast("date"), "week")


def completed_years(start_date: Column | str, as_of: date) -> Column:
    """Return the number of full years from ``start_date`` to ``as_of``, or null if ``start_date`` is later."""
    before_anniversary = (
        F.month(start_date) * 100 + dayofmonth(start_date)
        > as_of.month * 100 + as_of.day
    )
    years = as_of.year - F.year(start_date) - before_anniversary.cast("int")
    return when(as_column(start_date) <= date_literal(as_of), years)
