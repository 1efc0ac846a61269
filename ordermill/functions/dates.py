"""Column expressions for dates and date strings."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc

from ordermill.functions.logic import ColumnLike, as_column
from ordermill.period import Period
from ordermill.vocabulary import FIRST_YEAR, LAST_YEAR

# Month start dates. ``None`` represents rows with a null date.
Months = Collection[date | None]

_ISO_DATE_PATTERN = r"\A[0-9]{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])\z"


def is_iso_date_string(
    value: ColumnLike, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> Column:
    """Check for a ``YYYY-MM-DD`` string within the year range. Month lengths are not checked: February 30 passes."""
    date_str = as_column(value)
    return date_str.between(
        f"{first_year:04d}-01-01", f"{last_year:04d}-12-31"
    ) & date_str.rlike(_ISO_DATE_PATTERN)


def month_of(value: ColumnLike = "order_date") -> Column:
    """Truncate a date or a timestamp without time zone to the first day of its month."""
    return trunc(as_column(value).cast("date"), "month")


def is_in_months(months: Months, column: str = "order_date") -> Column:
    """Check whether a date column falls in one of ``months``. The result is never null."""
    return expr(build_months_predicate(months, column))


def build_months_predicate(months: Months, column: str) -> str:
    """Build the SQL for ``is_in_months``, merging consecutive months into ranges for Parquet row group pruning."""
    periods: list[Period] = []
    for month in sorted({month for month in months if month}):
        start = (
            periods.pop().start
            if periods and (month - periods[-1].end).days == 1
            else month
        )
        periods.append(Period(start, Period.month_of(month).end))
    clauses = [
        f"`{column}` >= DATE '{period.start}' AND `{column}` <= DATE '{period.end}'"
        for period in periods
    ]
    in_range = " OR ".join(clauses) or "false"
    return (
        f"(`{column}` IS NULL OR ({in_range}))"
        if None in months
        else f"(`{column}` IS NOT NULL AND ({in_range}))"
    )
