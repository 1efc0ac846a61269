"""Inclusive date ranges used to scope warehouse loads and checks."""

import calendar
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit, sequence


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``. Empty if ``start`` is after ``end``."""

    start: date
    end: date

    @classmethod
    def month_of(cls, day: date | None = None) -> Self:
        """Return the calendar month that contains ``day``, which defaults to today."""
        day = day or date.today()
        return cls(
            day.replace(day=1),
            day.replace(day=calendar.monthrange(day.year, day.month)[1]),
        )

    def months(self) -> list[date]:
        """Return the first day of each month that overlaps the period."""
        if self.start > self.end:
            return []
        first, last = (day.year * 12 + day.month - 1 for day in (self.start, self.end))
        return [
            date(index // 12, index % 12 + 1, 1) for index in range(first, last + 1)
        ]

    def days(self) -> Column:
        """Return an array column of the period's dates, to explode into a gap-free series."""
        if self.start > self.end:
            return array().cast("array<date>")
        return sequence(lit(self.start), lit(self.end))

    def contains(self, column: str = "order_date") -> Column:
        """Return a predicate for whether a date column is in the period; null if the date is null."""
        return col(column).between(self.start, self.end)

    def contains_text(self, column: str = "order_date") -> Column:
        """Like :meth:`contains`, but compare unparsed ISO strings to allow predicate pushdown."""
        return col(column).between(self.start.isoformat(), self.end.isoformat())


# Default date range for loads and checks.
STANDARD_PERIOD = Period(date(2022, 1, 1), date(2025, 1, 31))

# Defaults for the snapshot queries: a mid-month to mid-month reload, the monthly check date,
# the year-end closing date, and the cutoff for customer inactivity.
RELOAD_PERIOD = Period(date(2024, 3, 10), date(2025, 1, 20))
CHECK_DATE = date(2024, 3, 15)
CLOSING_DATE = date(2025, 1, 1)
INACTIVE_BEFORE = date(2023, 1, 1)
