"""Validation and type casting of raw order data.

A row is *well-formed* if its strings pass the format rules, and *valid* if its values also cast successfully: the
date exists, the id contains an integer and the numbers fit their types.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    raise_error,
    substring,
    when,
)

from ordermill.functions import numbers
from ordermill.functions.dates import is_iso_date_string, month_of
from ordermill.functions.logic import ColumnLike, all_of
from ordermill.functions.text import has_text
from ordermill.operators.frames import explode_records
from ordermill.operators.lookup import lookup
from ordermill.operators.ranking import deduplicate_keep_first
from ordermill.period import Period
from ordermill.schemas import ORDER_COLUMNS
from ordermill.vocabulary import CATEGORIES, FIRST_YEAR, LABEL_WIDTH, LAST_YEAR

# total_amount is always recomputed, so it is optional in the source data.
REQUIRED_COLUMNS = tuple(name for name in ORDER_COLUMNS if name != "total_amount")
LABEL_COLUMNS = ("product_category", "product_name", "status", "region")


@dataclass(frozen=True)
class CleanseRules:
    """Validation rules for raw orders.

    With ``strict``, a well-formed row that can't be cast fails the job instead of being dropped.
    """

    categories: Sequence[str] = CATEGORIES
    first_year: int = FIRST_YEAR
    last_year: int = LAST_YEAR
    blank_is_missing: bool = True
    strict: bool = False

    def format_tests(self, period: Period | None = None) -> dict[str, Column]:
        """Return the checks that a well-formed row must pass, keyed by rejection reason."""
        checks = {
            "missing": all_have_text() if self.blank_is_missing else all_not_null(),
            "date": is_iso_date_string("order_date", self.first_year, self.last_year),
            "quantity": numbers.is_positive_integer_string("quantity"),
            "price": numbers.is_positive_decimal_string("price"),
            "category": col("product_category").isin(*self.categories),
        }
        return checks | ({"period": period.contains_text()} if period else {})


PERIOD_RULES = CleanseRules()
FULL_REBUILD_RULES = CleanseRules(blank_is_missing=False)


def all_not_null(columns: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    return all_of(col(name).isNotNull() for name in columns)


def all_have_text(columns: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    return all_of(has_text(name) for name in columns)


def cast_raw_columns() -> dict[str, Column]:
    """Return the typed column expressions for a well-formed raw row. Failed casts produce null."""
    quantity = numbers.parse_integer_part("quantity")
    price = numbers.to_money("price")
    return {
        "order_id": numbers.parse_number_after_prefix("order_id"),
        "order_date": col("order_date").try_cast("date"),
        "quantity": quantity,
        "price": price,
        "total_amount": numbers.line_total(quantity, price),
    }


def truncate_labels(
    columns: Sequence[str] = LABEL_COLUMNS, width: int = LABEL_WIDTH
) -> dict[str, Column]:
    """Return expressions that truncate the label columns to the clean table's column width."""
    return {name: substring(name, 1, width) for name in columns}


def _all_casts_succeeded(typed_columns: Mapping[str, Column] | DataFrame) -> Column:
    # An overflowing quantity or price also makes the total null, so checking the total covers both.
    return all_of(
        typed_columns[name].isNotNull()
        for name in ("order_id", "order_date", "total_amount")
    )


def rejection_reason(
    rules: CleanseRules = PERIOD_RULES, period: Period | None = None
) -> Column:
    """Return the name of the first check that a raw row fails, or null for a valid row."""
    checks = rules.format_tests(period) | {
        "conversion": _all_casts_succeeded(cast_raw_columns())
    }
    return coalesce(*(when(~condition, reason) for reason, condition in checks.items()))


def get_valid_orders(
    raw: DataFrame, rules: CleanseRules = PERIOD_RULES, period: Period | None = None
) -> DataFrame:
    """Return the valid rows, cast to their types but not deduplicated. Extra columns pass through."""
    typed_columns = cast_raw_columns()
    well_formed = raw.where(all_of(rules.format_tests(period).values()))
    # The generator blocks predicate pushdown, so each cast is evaluated once instead of again in the
    # filter, and only well-formed rows can trigger the strict-mode error.
    converted = well_formed.select(
        *(name for name in raw.columns if name not in typed_columns),
        explode_records([typed_columns]),
    )
    is_valid = _all_casts_succeeded(converted)
    if rules.strict:
        message = format_string(
            "the raw row with ingest_seq %s cannot be converted", "ingest_seq"
        )
        is_valid = when(is_valid, True).otherwise(raise_error(message))
    return converted.where(is_valid).withColumns(truncate_labels()).select(*raw.columns)


def cleanse(
    raw: DataFrame,
    rules: CleanseRules = PERIOD_RULES,
    period: Period | None = None,
    columns: Sequence[ColumnLike] = ORDER_COLUMNS,
) -> DataFrame:
    """Validate and deduplicate raw orders, keeping the earliest ingested valid row per order.

    ``columns`` must include ``order_id``. They are projected before the shuffle to avoid shuffling unused data.
    """
    orders = get_valid_orders(raw, rules, period).select("ingest_seq", *columns)
    return deduplicate_keep_first(orders, ["order_id"]).drop("ingest_seq")


def cleanse_each_month(
    raw: DataFrame, months: Sequence[date], rules: CleanseRules = PERIOD_RULES
) -> DataFrame:
    """Cleanse each of the given calendar months independently, in a single scan."""
    overall_period = Period(min(months), Period.month_of(max(months)).end)
    in_months = substring("order_date", 1, 7).isin(
        [f"{month:%Y-%m}" for month in months]
    )
    orders = get_valid_orders(raw.where(in_months), rules, overall_period).select(
        "ingest_seq", *ORDER_COLUMNS
    )
    return deduplicate_keep_first(orders, ["order_id", month_of()]).drop("ingest_seq")


def get_rejected_rows(
    raw: DataFrame, rules: CleanseRules = PERIOD_RULES, period: Period | None = None
) -> DataFrame:
    """Return the raw rows that ``cleanse`` drops, with all original columns and a ``reason``.

    A valid row dropped by deduplication has the reason ``duplicate``, and ``kept_seq`` identifies the retained row.
    """
    validated = raw.withColumn("reason", rejection_reason(rules, period)).withColumn(
        "order_key", when(col("reason").isNull(), cast_raw_columns()["order_id"])
    )
    duplicate_keys = (
        get_valid_orders(raw, rules, period)
        .groupBy(col("order_id").alias("order_key"))
        .agg(F.min("ingest_seq").alias("kept_seq"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .drop("copies")
    )
    reason = coalesce("reason", when(col("ingest_seq") > col("kept_seq"), "duplicate"))
    with_reason = lookup(validated, duplicate_keys, ["order_key"]).withColumn(
        "reason", reason
    )
    return with_reason.where(col("reason").isNotNull()).drop("order_key")
