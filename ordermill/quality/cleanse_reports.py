"""Reports on how cleansing affects raw rows, including the conflicts and discrepancies it masks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    sha2,
    unhex,
    when,
)

from ordermill.functions.dates import month_of
from ordermill.functions.logic import concat_matching_names
from ordermill.functions.numbers import sum_money
from ordermill.operators.cleanse import (
    PERIOD_RULES,
    CleanseRules,
    cleanse,
    rejection_reason,
    cast_raw_columns,
    get_valid_orders,
)
from ordermill.operators.frames import union_all
from ordermill.operators.keys import find_duplicate_keys
from ordermill.operators.lookup import lookup
from ordermill.period import Period
from ordermill.schemas import MONEY_SUM, ORDER_COLUMNS

_PARSEABLE_TOTAL_PATTERN = r"\A-?[0-9]{1,15}(?:\.[0-9]+)?\z"


def count_row_outcomes(
    raw: DataFrame, period: Period, rules: CleanseRules = PERIOD_RULES
) -> DataFrame:
    """Count raw rows per arrival month by outcome: invalid, out of period, duplicate or loaded."""
    raw = raw.withColumn("received_month", month_of("received_at"))
    outcome = when(rejection_reason(rules).isNotNull(), "invalid").when(
        ~period.contains_text(), "outside"
    )
    outcome_counts = (
        raw.select("received_month", outcome.alias("outcome"))
        .groupBy("received_month")
        .agg(
            count("*").alias("raw_rows"),
            count_if(col("outcome") == "invalid").alias("invalid_rows"),
            count_if(col("outcome") == "outside").alias("out_of_period_rows"),
            count_if(isnull("outcome")).alias("candidates"),
        )
    )
    deduplicated = (
        get_valid_orders(raw, rules, period)
        .groupBy("order_id")
        .agg(
            *(
                min_by(name, "ingest_seq").alias(name)
                for name in ("received_month", "total_amount")
            )
        )
    )
    return (
        union_all([outcome_counts, deduplicated])
        .groupBy("received_month")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("raw_rows", "invalid_rows", "out_of_period_rows")
            ),
            (F.sum("candidates") - count("order_id")).alias("duplicate_rows"),
            count("order_id").alias("loaded_rows"),
            sum_money().alias("loaded_amount"),
        )
    )


def _row_hash() -> Column:
    """Return the SHA-256 of a clean row, excluding its ID and total, or null if any hashed value is null.

    Values are length-prefixed so that column boundaries are unambiguous.
    """
    values = [
        col(name).cast("string")
        for name in ORDER_COLUMNS
        if name not in ("order_id", "total_amount")
    ]
    return unhex(
        sha2(
            concat(*(concat(octet_length(value), lit(":"), value) for value in values)),
            256,
        )
    )


def preview_reload(
    raw: DataFrame, clean: DataFrame, period: Period, rules: CleanseRules = PERIOD_RULES
) -> DataFrame:
    """Return the order IDs that reloading the period would insert, delete or update, without writing anything.

    Columns that are compared but not reported are shuffled as a single SHA-256 digest per row.
    """
    digest = _row_hash()
    old = (
        clean.where(period.contains())
        .select("order_id", "total_amount", digest.alias("digest"))
        .groupBy("order_id")
        .agg(
            count("*").alias("old_rows"),
            F.sum("total_amount").alias("old_total"),
            F.min("digest").alias("old_digest"),
        )
    )
    old_total = col("old_total")
    new_total = col("total_amount")
    new = cleanse(
        raw, rules, period, ["order_id", new_total, digest.alias("new_digest")]
    )
    # Valid rows contain no nulls, so a null comparison result means the old row differs from the new one.
    is_same = (
        (col("old_rows") == 1)
        & (old_total == new_total)
        & (col("old_digest") == col("new_digest"))
    )
    change_type = (
        when(isnull("old_rows"), "insert")
        .when(isnull("new_digest"), "delete")
        .when(~is_same.eqNullSafe(True), "update")
    )
    changes = old.join(new, "order_id", "full").select(
        "order_id",
        change_type.alias("change_type"),
        coalesce("old_rows", lit(0)).alias("old_rows"),
        old_total,
        new_total.alias("new_total"),
    )
    return changes.where(isnotnull("change_type"))


def find_resend_conflicts(
    raw: DataFrame, rules: CleanseRules = PERIOD_RULES
) -> DataFrame:
    """Return orders with multiple valid rows, along with the columns in which those rows differ."""
    # Most orders arrive only once. Filter them out using just the ID column before grouping full rows.
    order_ids = raw.select(cast_raw_columns()["order_id"].alias("order_id"))
    duplicate_ids = find_duplicate_keys(order_ids, ["order_id"]).drop("row_count")
    versions = (
        lookup(get_valid_orders(raw, rules), duplicate_ids, ["order_id"], "left_semi")
        .groupBy(*ORDER_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min("ingest_seq").alias("first"),
            F.max("ingest_seq").alias("last"),
        )
    )
    # Valid rows contain no nulls, so a column has conflicting values if and only if its min and max differ.
    differing = concat_matching_names(
        {
            name: F.min(name) != F.max(name)
            for name in ORDER_COLUMNS
            if name != "order_id"
        }
    )
    orders = versions.groupBy("order_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("first").alias("first_seq"),
        F.max("last").alias("last_seq"),
        differing.alias("differing"),
    )
    return orders.where(col("copies") > 1)


def find_total_discrepancies(
    raw: DataFrame, rules: CleanseRules = PERIOD_RULES
) -> DataFrame:
    """Return valid rows whose source total cannot be parsed or differs from the total computed during cleansing."""
    parsed = when(
        col("total_amount").rlike(_PARSEABLE_TOTAL_PATTERN),
        col("total_amount").try_cast(MONEY_SUM),
    )
    totals = get_valid_orders(raw.withColumn("stated_total", parsed), rules).select(
        "ingest_seq",
        "order_id",
        "stated_total",
        col("total_amount").alias("computed_total"),
    )
    difference = (col("stated_total") - col("computed_total")).cast(MONEY_SUM)
    return totals.where(
        ~col("stated_total").eqNullSafe(col("computed_total"))
    ).withColumn("difference", difference)
