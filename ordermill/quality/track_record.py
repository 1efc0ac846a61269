"""Summaries of the check log: the latest status and incident history of each check."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    nullif,
    regexp_extract,
    struct,
    when,
)

from ordermill.operators.ordered import RangePartitionedGroups
from ordermill.quality.checks import ERROR, FAILED, PASSED
from ordermill.quality.suite import FAILURE_PREFIX

_CHECK_KEY_COLUMNS = ["table_name", "check_type"]
_RUN_ORDER_COLUMNS = ["execution_date", "check_id"]


def parse_violation_count() -> Column:
    """Extract the violation count from a failed run's message; null for other statuses or unparseable messages."""
    digits = regexp_extract("error_message", rf"\A{FAILURE_PREFIX}([0-9]{{1,18}}) ", 1)
    return when(col("status") == FAILED, nullif(digits, lit("")).cast("bigint"))


def get_latest_status(log_df: DataFrame) -> DataFrame:
    """Return the run, failure and error counts, latest result and last pass time for each view and check."""
    status = col("status")
    runs_df = log_df.dropna(subset=[*_CHECK_KEY_COLUMNS, "execution_date"])
    return runs_df.groupBy(*_CHECK_KEY_COLUMNS).agg(
        count("*").alias("runs"),
        count_if(status == FAILED).alias("failed_runs"),
        count_if(status == ERROR).alias("error_runs"),
        F.max("execution_date").alias("last_run"),
        max_by(status, struct(*_RUN_ORDER_COLUMNS)).alias("last_status"),
        max_by(parse_violation_count(), struct(*_RUN_ORDER_COLUMNS)).alias(
            "last_count"
        ),
        F.max(when(status == PASSED, col("execution_date"))).alias("last_passed"),
    )


def find_failure_streaks(log_df: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive check failures. Errored runs neither extend nor end a streak."""
    completed_df = log_df.dropna(subset=[*_CHECK_KEY_COLUMNS, "execution_date"]).where(
        col("status").isin(PASSED, FAILED)
    )
    runs_df = completed_df.select(
        *_CHECK_KEY_COLUMNS,
        *_RUN_ORDER_COLUMNS,
        (col("status") == PASSED).alias("passed"),
        parse_violation_count().alias("violations"),
    )
    # Gaps and islands: failures in the same streak share the same running count of passes.
    failures_df = (
        RangePartitionedGroups.of(runs_df, _CHECK_KEY_COLUMNS, _RUN_ORDER_COLUMNS)
        .scan(
            totals={"passes": col("passed").cast("int")},
            following={"next_run": "execution_date"},
        )
        .rows.where(~col("passed"))
    )
    streaks_df = failures_df.groupBy(*_CHECK_KEY_COLUMNS, "passes").agg(
        min_by("check_id", struct(*_RUN_ORDER_COLUMNS)).alias("first_check_id"),
        F.min("execution_date").alias("started_at"),
        count("*").alias("failed_runs"),
        max_by("next_run", struct(*_RUN_ORDER_COLUMNS)).alias("resolved_at"),
        F.max("violations").alias("peak_count"),
    )
    return streaks_df.select(
        "first_check_id",
        *_CHECK_KEY_COLUMNS,
        "started_at",
        "failed_runs",
        "resolved_at",
        "peak_count",
    )
