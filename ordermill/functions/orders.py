"""Column expressions for typed order records."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull

from ordermill.vocabulary import CANCELLED_STATUSES


def is_cancelled() -> Column:
    """Return whether the status is a cancellation in either supported language; false for a null status."""
    return isnotnull("status") & col("status").isin(*CANCELLED_STATUSES)
