"""Declarative data quality checks, with functions to count violations, build monthly scorecards and flag rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from ordermill.functions.dates import month_of
from ordermill.functions.logic import any_of
from ordermill.operators.frames import (
    alias_columns,
    create_dataframe,
    explode_records,
    union_all,
)
from ordermill.operators.keys import find_duplicate_keys
from ordermill.operators.lookup import Lookup, apply_lookups
from ordermill.period import Period
from ordermill.schemas import DATE, TEXT, schema
from ordermill.vocabulary import ALLOWED_STATUSES, ZERO_TOTAL_STATUS

PASSED = "passed"
FAILED = "failed"
ERROR = "error"

# The check_type values logged for the five standard checks.
UNIQUENESS = "уникальность"
COMPLETENESS = "полнота"
VALIDITY = "валидность"
ACCURACY = "правильность"
CONSISTENCY = "непротиворечивость"

# Violation descriptions used in the log messages of failed checks.
VIOLATION_LABELS = {
    UNIQUENESS: "дубликатов order_id",
    COMPLETENESS: "записей с пропущенными критическими полями",
    VALIDITY: "недопустимых статусов",
    ACCURACY: "несоответствий total_amount = price * quantity",
    CONSISTENCY: "отмененных заказов с ненулевой суммой",
}


@dataclass(frozen=True, eq=False)
class RowCheck:
    """Row-level check that counts rows where ``violation`` is true. A null result is not a violation."""

    check_type: str
    flag: str
    violation: Column


@dataclass(frozen=True)
class UniqueKeyCheck:
    """Uniqueness check that counts duplicated key values. Nulls are treated as equal."""

    check_type: str
    flag: str
    key: Sequence[str]

    def evidence(self, rows: DataFrame) -> Lookup:
        """Return a lookup that marks duplicate keys in the ``flag`` column, which ``violation`` reads."""
        duplicate_keys = find_duplicate_keys(rows, self.key).select(
            *self.key, lit(True).alias(self.flag)
        )
        return Lookup(duplicate_keys, self.key, nulls_match=True)

    @property
    def violation(self) -> Column:
        return col(self.flag)


@dataclass(frozen=True)
class DependencyCheck:
    """Functional dependency check.

    Counts rows whose ``dependent`` is not the most frequent value for their ``determinant``. Nulls pass.
    """

    check_type: str
    flag: str
    determinant: str
    dependent: str

    def evidence(self, rows: DataFrame) -> Lookup:
        pairs = (
            rows.select(self.determinant, self.dependent)
            .dropna()
            .groupBy(self.determinant, self.dependent)
            .count()
        )
        most_frequent = min_by(self.dependent, struct(-col("count"), self.dependent))
        return Lookup(
            pairs.groupBy(self.determinant).agg(most_frequent.alias(self.flag)),
            [self.determinant],
        )

    @property
    def violation(self) -> Column:
        return col(self.flag) != col(self.dependent)


Check = RowCheck | UniqueKeyCheck | DependencyCheck


def build_standard_checks(
    *check_types: str,
    statuses: Sequence[str] = ALLOWED_STATUSES,
    zero_total_status: str = ZERO_TOTAL_STATUS,
) -> list[Check]:
    """Return the five standard mart checks in logging order, filtered to ``check_types`` if any are given."""
    status = col("status")
    total = col("total_amount")
    checks = [
        UniqueKeyCheck(UNIQUENESS, "is_duplicate", ["order_id"]),
        RowCheck(COMPLETENESS, "is_incomplete", isnull("order_id") | total.isNull()),
        RowCheck(VALIDITY, "is_invalid", ~status.isin(*statuses)),
        RowCheck(ACCURACY, "is_inaccurate", total != col("price") * col("quantity")),
        RowCheck(
            CONSISTENCY, "is_inconsistent", (status == zero_total_status) & (total != 0)
        ),
    ]
    return [
        check for check in checks if not check_types or check.check_type in check_types
    ]


def verdict(violations_col: str = "violations") -> Column:
    return when(col(violations_col) > 0, FAILED).otherwise(PASSED)


def count_violations(
    rows: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count`` and ``violations`` per ``check_type``, optionally grouped by the ``by`` columns.

    All row checks share one aggregation, as do all dependency checks. Only the columns that a check compares
    are shuffled, along with a count.
    """
    counts = [
        _count_key_violations(rows, check, by)
        for check in checks
        if isinstance(check, UniqueKeyCheck)
    ]
    for check_cls, count_fn in (
        (DependencyCheck, _count_dependency_violations),
        (RowCheck, _count_row_violations),
    ):
        if matching_checks := [
            check for check in checks if isinstance(check, check_cls)
        ]:
            counts.append(count_fn(rows, matching_checks, by))
    return union_all(counts).select(*by, "check_type", "row_count", "violations")


def _count_key_violations(
    rows: DataFrame, check: UniqueKeyCheck, by: Sequence[str]
) -> DataFrame:
    key_counts = rows.groupBy(*by, *check.key).count()
    return _aggregate_per_check(
        key_counts, by, F.sum("count"), {check.check_type: count_if(col("count") > 1)}
    )


def _count_dependency_violations(
    rows: DataFrame, checks: Sequence[DependencyCheck], by: Sequence[str]
) -> DataFrame:
    value_pairs = explode_records(
        {
            "place": lit(index),
            "a": col(check.determinant).cast(TEXT),
            "b": col(check.dependent).cast(TEXT),
        }
        for index, check in enumerate(checks)
    )
    non_null_count = when(isnotnull("a") & isnotnull("b"), col("count")).otherwise(0)
    pair_counts = rows.select(*by, value_pairs).groupBy(*by, "place", "a", "b").count()
    determinant_counts = pair_counts.groupBy(*by, "place", "a").agg(
        F.sum("count").alias("count"),
        (F.sum(non_null_count) - F.max(non_null_count)).alias("strays"),
    )

    def sum_for_check(column: str, index: int) -> Column:
        return F.sum(when(col("place") == index, col(column)))

    violations = {
        check.check_type: sum_for_check("strays", index)
        for index, check in enumerate(checks)
    }
    return _aggregate_per_check(
        determinant_counts, by, sum_for_check("count", 0), violations
    )


def _count_row_violations(
    rows: DataFrame, checks: Sequence[RowCheck], by: Sequence[str]
) -> DataFrame:
    return _aggregate_per_check(
        rows,
        by,
        count("*"),
        {check.check_type: count_if(check.violation) for check in checks},
    )


def _aggregate_per_check(
    rows: DataFrame,
    by: Sequence[str],
    row_count: Column,
    violations: Mapping[str, Column],
) -> DataFrame:
    """Compute all violation counts in a single aggregation, then explode them into one row per check."""
    counts = rows.groupBy(*by).agg(
        row_count.alias("row_count"), array(*violations.values()).alias("counts")
    )
    per_check = explode_records(
        {"check_type": lit(check_type), "violations": zeroifnull(col("counts")[index])}
        for index, check_type in enumerate(violations)
    )
    return counts.select(*by, zeroifnull("row_count").alias("row_count"), per_check)


def build_monthly_scorecard(
    mart: DataFrame, period: Period, checks: Sequence[Check]
) -> DataFrame:
    """Run every check on each month of the period independently. Months with no rows pass."""
    rows = mart.where(period.contains()).withColumn("order_month", month_of())
    month_check_pairs = [
        (month, check.check_type) for month in period.months() for check in checks
    ]
    grid = create_dataframe(
        mart.sparkSession, month_check_pairs, schema(order_month=DATE, check_type=TEXT)
    )
    scores = grid.join(
        count_violations(rows, checks, ["order_month"]), grid.columns, "left"
    )
    return scores.fillna(0, ["row_count", "violations"]).withColumn("status", verdict())


def find_violating_rows(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the rows that fail any check, with all their columns plus one non-null boolean flag per check."""
    flags = {check.flag: check.violation.eqNullSafe(True) for check in checks}
    flagged = apply_lookups(rows, build_check_lookups(rows, checks)).select(
        *rows.columns, *alias_columns(flags)
    )
    return flagged.where(any_of(map(col, flags)))


def build_check_lookups(rows: DataFrame, checks: Sequence[Check]) -> list[Lookup]:
    """Return the lookups that must be joined before each check's ``violation`` can be evaluated per row."""
    return [check.evidence(rows) for check in checks if not isinstance(check, RowCheck)]
