"""Infer data quality rules from the mart's history, replacing hand-written lists that go stale.

Candidates are generated from the schema and a single profile of the historical data. Those that hold for
nearly all historical rows are kept and then validated on the most recent months, which are held out.
"""

from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from itertools import accumulate, permutations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    format_string,
    isnotnull,
    least,
    lit,
    regexp_replace,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from ordermill.functions.dates import month_of
from ordermill.operators.frames import alias_columns, create_dataframe, explode_records
from ordermill.operators.keys import log_bucket
from ordermill.quality.checks import Check, DependencyCheck, RowCheck, count_violations
from ordermill.schemas import LONG, TEXT, schema
from ordermill.scratch import materialize

TOTAL_FORMULAS = ("total_amount = price * quantity", "total_amount = 0")

_DEPENDENCY_SEPARATOR = " -> "
_ALL_ROWS_PREDICATE = "true"

SUGGESTED_RULES_SCHEMA = schema(
    rule_type=TEXT,
    column_name=TEXT,
    rule=TEXT,
    applies_to=TEXT,
    history_rows=LONG,
    history_violations=LONG,
    recent_rows=LONG,
    recent_violations=LONG,
)


class Rule(NamedTuple):
    """A data quality rule.

    ``rule`` is a SQL predicate for the rows matching ``applies_to``, or ``a -> b`` for a functional dependency.
    """

    rule_type: str
    column_name: str
    rule: str
    applies_to: str = _ALL_ROWS_PREDICATE


def rules_to_checks(rules: Iterable[Rule]) -> list[Check]:
    """Convert rules, or rows collected from :func:`suggest_rules`, into data quality checks."""
    return [
        _rule_to_check(rule, f"breaks_rule_{index}")
        for index, rule in enumerate(rules, start=1)
    ]


def _rule_to_check(rule: Rule, flag: str) -> Check:
    if rule.rule_type == "dependency":
        return DependencyCheck(rule.rule, flag, *rule.rule.split(_DEPENDENCY_SEPARATOR))
    name = (
        rule.rule
        if rule.applies_to == _ALL_ROWS_PREDICATE
        else f"{rule.rule} where {rule.applies_to}"
    )
    return RowCheck(name, flag, expr(rule.applies_to) & ~expr(rule.rule))


def suggest_rules(
    mart: DataFrame,
    recent_months: int = 3,
    tolerance: float = 0.05,
    rare_share: float = 0.005,
) -> DataFrame:
    """Return rules with a historical violation rate of at most ``tolerance``, and their recent violation counts.

    Values with a frequency below ``rare_share`` are treated as errors, and the same fraction of rows may fall
    outside a range. ``still_holds`` indicates whether the recent months are also within the tolerance.
    Candidates include allowed values for string columns, ranges for numeric columns other than IDs, and
    functional dependencies between any two columns.
    """
    cutoff = add_months(lit(_find_latest_month(mart, rare_share)), 1 - recent_months)
    flagged_df = mart.withColumn(
        "is_recent", coalesce(col("order_date") >= cutoff, lit(False))
    )
    profile = materialize(
        _profile_columns(flagged_df.where(~col("is_recent")).drop("is_recent"))
    )
    string_cols = [field.name for field in mart.schema if field.dataType == TEXT]
    numeric_cols = [
        field.name for field in mart.schema if isinstance(field.dataType, NumericType)
    ]

    frequent_values = _find_frequent_values(
        profile.where(col("name").isin(string_cols)), rare_share
    )
    candidates = [
        *(Rule("not_null", name, f"{name} IS NOT NULL") for name in mart.columns),
        *(
            Rule("allowed_values", name, f"{name} IN ({', '.join(values)})")
            for name, values in frequent_values.items()
        ),
        *_suggest_range_rules(
            profile,
            [name for name in numeric_cols if not name.endswith("_id")],
            rare_share,
        ),
        *(
            Rule("formula", "total_amount", formula, f"status = {status}")
            for status in frequent_values.get("status", [])
            for formula in TOTAL_FORMULAS
        ),
        *_find_candidate_dependencies(profile, mart.columns, tolerance),
    ]
    return (
        _count_rule_violations(flagged_df, candidates)
        .where(col("history_rows") > 0)
        .where(col("history_violations") <= tolerance * col("history_rows"))
        .withColumn(
            "still_holds", col("recent_violations") <= tolerance * col("recent_rows")
        )
    )


def _find_latest_month(mart: DataFrame, rare_share: float) -> date | None:
    """Return the latest month with at least ``rare_share`` of the rows, so future-dated outliers are ignored."""
    monthly_counts = dict(mart.groupBy(month_of()).count().collect())
    min_rows = rare_share * sum(monthly_counts.values())
    return max(
        (
            month
            for month, count in monthly_counts.items()
            if month and count >= min_rows
        ),
        default=None,
    )


def _count_rule_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the in-scope rows and violations for each rule, split into historical and recent periods."""
    checks = rules_to_checks(rules)
    scope_checks = [
        RowCheck(scope, "in_scope", expr(scope))
        for scope in {rule.applies_to for rule in rules}
    ]
    results = count_violations(df, [*checks, *scope_checks], ["is_recent"]).collect()
    counts = {(row.check_type, row.is_recent): row.violations for row in results}
    records = [
        (
            *rule,
            *(
                counts.get((name, is_recent), 0)
                for is_recent in (False, True)
                for name in (rule.applies_to, check.check_type)
            ),
        )
        for rule, check in zip(rules, checks, strict=True)
    ]
    return create_dataframe(df.sparkSession, records, SUGGESTED_RULES_SCHEMA)


def _profile_columns(history: DataFrame) -> DataFrame:
    """Return the ``count`` of each column ``name`` and ``value``, with per-column violation bounds in ``strays``.

    A one-bit hash splits each column's values into two buckets. Among the rows that share a ``value``, the
    size of the smaller bucket is a lower bound on the violations of a functional dependency on that column.
    This prunes candidate dependencies without counting value pairs.
    """
    hash_bits = {
        f"camp_{name}": when(isnotnull(name), xxhash64(name) > 0)
        for name in history.columns
    }
    name_value_pairs = explode_records(
        {"name": lit(name), "value": col(name).cast(TEXT)} for name in history.columns
    )
    unpivoted_df = (
        history.withColumns(hash_bits)
        .select(*hash_bits, name_value_pairs)
        .dropna(subset="value")
    )
    min_violations = (
        least(count_if(bit_col), count_if(~col(bit_col))) for bit_col in hash_bits
    )
    return unpivoted_df.groupBy("name", "value").agg(
        F.count("*").alias("count"), array(*min_violations).alias("strays")
    )


def _find_candidate_dependencies(
    profile: DataFrame, columns: Sequence[str], tolerance: float
) -> Iterator[Rule]:
    """Yield a functional dependency for each column pair that the profile doesn't rule out.

    Pairs with a nearly unique determinant or a nearly constant dependent hold trivially and are skipped.
    """
    min_violations = array(*(F.sum(col("strays")[i]) for i in range(len(columns))))
    aggregations = {
        "filled": F.sum("count"),
        "distinct": F.count("*"),
        "commonest": F.max("count"),
        "strays": min_violations,
    }
    for determinant, dependent in permutations(
        sorted(profile.groupBy("name").agg(*alias_columns(aggregations)).collect()), 2
    ):
        max_violations = tolerance * determinant.filled
        is_nontrivial = (
            determinant.filled - determinant.distinct > max_violations
            and dependent.commonest < (1 - tolerance) * dependent.filled
        )
        if (
            is_nontrivial
            and determinant.strays[columns.index(dependent.name)] <= max_violations
        ):
            yield Rule(
                "dependency",
                dependent.name,
                f"{determinant.name}{_DEPENDENCY_SEPARATOR}{dependent.name}",
            )


def _find_frequent_values(
    profile: DataFrame, rare_share: float
) -> dict[str, Sequence[str]]:
    """Return each column's frequent values as SQL literals, at most ``1 / rare_share`` per column."""
    profile_with_totals = profile.join(
        broadcast(profile.groupBy("name").agg(F.sum("count").alias("filled"))), "name"
    )
    sql_literal = format_string("'%s'", regexp_replace("value", r"['\\]", r"\\$0"))
    frequent_df = profile_with_totals.where(col("count") >= rare_share * col("filled"))
    return dict(
        sorted(
            frequent_df.groupBy("name")
            .agg(sort_array(collect_list(sql_literal)))
            .collect()
        )
    )


def _suggest_range_rules(
    profile: DataFrame, columns: Sequence[str], rare_share: float
) -> Iterator[Rule]:
    """Yield a range rule per column by trimming the tails of a log-scale histogram.

    Buckets are less than 2% wide, and the size of the histogram is independent of the row count.
    """
    value = col("value").try_cast("double")
    grouped = profile.where(col("name").isin(columns)).groupBy(
        "name", log_bucket(value)
    )
    histogram = grouped.agg(
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.sum("count").alias("rows"),
    ).collect()
    for name in columns:
        if buckets := sorted(bucket for bucket in histogram if bucket.name == name):
            max_tail_rows = rare_share / 2 * sum(bucket.rows for bucket in buckets)
            trim_low, trim_high = (
                sum(
                    cumulative <= max_tail_rows
                    for cumulative in accumulate(bucket.rows for bucket in ordered)
                )
                for ordered in (buckets, buckets[::-1])
            )
            yield Rule(
                "range",
                name,
                f"{name} BETWEEN {buckets[trim_low].low:.12g} AND {buckets[-1 - trim_high].high:.12g}",
            )
