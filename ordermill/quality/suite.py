"""Run a suite of data quality checks with per-check error isolation, and log the results."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ordermill.operators.frames import create_dataframe
from ordermill.operators.keys import get_next_id
from ordermill.period import Period
from ordermill.quality.checks import (
    ERROR,
    FAILED,
    VIOLATION_LABELS,
    PASSED,
    Check,
    count_violations,
    build_standard_checks,
)
from ordermill.schemas import DQ_LOG, LONG, schema
from ordermill.session import SPARK_ERRORS
from ordermill.sources.table import CommitMetadata, Table

logger = logging.getLogger(__name__)

# Log message prefixes for checks that found violations and checks that could not run.
FAILURE_PREFIX = "Обнаружено "
ERROR_PREFIX = "Ошибка выполнения: "

_DEFAULT_VIOLATION_LABEL = "нарушений"


@dataclass(frozen=True)
class CheckResult:
    check_type: str
    status: str
    violations: int | None
    error_message: str | None

    @classmethod
    def counted(cls, check_type: str, violations: int) -> Self:
        if not violations:
            return cls(check_type, PASSED, 0, None)
        label = VIOLATION_LABELS.get(check_type, _DEFAULT_VIOLATION_LABEL)
        return cls(
            check_type, FAILED, violations, f"{FAILURE_PREFIX}{violations} {label}"
        )

    @classmethod
    def broken(cls, check_type: str, error: Exception) -> Self:
        cause = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        return cls(
            check_type, ERROR, None, ERROR_PREFIX + cause.strip().partition("\n")[0]
        )


def evaluate_checks(
    read_df: Callable[[], DataFrame], checks: Sequence[Check]
) -> list[CheckResult]:
    """Return one result per check, in input order, including checks that could not run.

    Checks that don't resolve against the schema are marked as errors before any data is scanned. The rest
    run in a single query, falling back to one query per check if it fails.
    """
    try:
        df = read_df()
    except SPARK_ERRORS as error:
        return [CheckResult.broken(check.check_type, error) for check in checks]
    results, runnable_checks = {}, []
    for check in checks:
        try:
            count_violations(df, [check])
            runnable_checks.append(check)
        except SPARK_ERRORS as error:
            results[check.check_type] = CheckResult.broken(check.check_type, error)
    if runnable_checks:
        results |= {
            result.check_type: result for result in _run_checks(df, runnable_checks)
        }
    return [results[check.check_type] for check in checks]


def _run_checks(df: DataFrame, checks: Sequence[Check]) -> list[CheckResult]:
    try:
        counts = count_violations(df, checks).collect()
    except SPARK_ERRORS as error:
        if len(checks) == 1:
            return [CheckResult.broken(checks[0].check_type, error)]
        return [result for check in checks for result in _run_checks(df, [check])]
    return [CheckResult.counted(row.check_type, row.violations) for row in counts]


def log_results(
    log_table: Table,
    table_name: str,
    results: Sequence[CheckResult],
    started_at: datetime,
    metadata: CommitMetadata | None = None,
) -> DataFrame:
    """Append the results to the log with sequential ids and return the new rows with a ``violations`` column."""
    entries = [
        (
            check_id,
            result.check_type,
            table_name,
            started_at,
            result.status,
            result.error_message,
            result.violations,
        )
        for check_id, result in enumerate(
            results, start=get_next_id(log_table.read(), "check_id")
        )
    ]
    entries_df = create_dataframe(
        log_table.spark, entries, schema(DQ_LOG, violations=LONG)
    )
    log_table.append(entries_df.hint("rebalance"), metadata)
    return entries_df


def check_view(
    view: str,
    log_table: Table,
    period: Period,
    checks: Sequence[Check] | None = None,
    metadata: CommitMetadata | None = None,
    partitioned_view: str | None = None,
) -> DataFrame:
    """Run checks on one period of a catalog view and log the results with the run's start time in UTC.

    A failed check is logged without raising an exception or modifying the checked data.
    If given, ``partitioned_view`` must expose the same rows plus the ``month`` partition column. It is read
    instead of ``view`` to enable partition pruning.
    """

    def read_period() -> DataFrame:
        df = log_table.spark.table(partitioned_view or view).where(period.contains())
        return (
            df.where(col("month").between(period.start.replace(day=1), period.end))
            if partitioned_view
            else df
        )

    started_at = datetime.now(UTC).replace(tzinfo=None)
    results = evaluate_checks(read_period, checks or build_standard_checks())
    for result in results:
        logger.info(
            "%s: %s %s %s",
            view,
            result.check_type,
            result.status,
            result.error_message or "",
        )
    logged_df = log_results(log_table, view, results, started_at, metadata)
    return logged_df.withColumns(
        {"period_start": lit(period.start), "period_end": lit(period.end)}
    )
