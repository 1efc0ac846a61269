"""Standalone queries that run each cleansing and star schema load step against a snapshot table.

Each shows the output of a single rule, which helps debug a load that drops more rows than expected.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from ordermill.functions.logic import all_of
from ordermill.functions.numbers import line_total
from ordermill.operators import cleanse, star
from ordermill.operators.keys import assign_ids_to_new_keys, find_duplicate_keys
from ordermill.operators.ranking import deduplicate_keep_first
from ordermill.period import CHECK_DATE, STANDARD_PERIOD, Period
from ordermill.schemas import CATEGORY, DIMENSIONS, PRODUCT
from ordermill.sources.snapshot import read_dimensions, read_snapshot


def _filter_raw_orders(
    spark: SparkSession, data_dir: str, *check_names: str
) -> DataFrame:
    conditions = cleanse.PERIOD_RULES.format_tests()
    return read_snapshot(spark, data_dir, "raw_orders").where(
        all_of(conditions[name] for name in check_names)
    )


def require_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with no nulls in the required columns."""
    return read_snapshot(spark, data_dir, "raw_orders").where(cleanse.all_not_null())


def require_not_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows in which no required value is null, empty or only spaces."""
    return _filter_raw_orders(spark, data_dir, "missing")


def valid_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose date string is well-formed and has an accepted year."""
    return _filter_raw_orders(spark, data_dir, "date")


def valid_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose quantity is a positive integer."""
    return _filter_raw_orders(spark, data_dir, "quantity")


def valid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose price is a positive number in plain decimal notation."""
    return _filter_raw_orders(spark, data_dir, "price")


def allow_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose category exactly matches an entry in the allow list."""
    return _filter_raw_orders(spark, data_dir, "category")


def period_filter_text(
    spark: SparkSession, data_dir: str, period: Period = STANDARD_PERIOD
) -> DataFrame:
    """Return raw rows whose unparsed date falls within the period by string comparison."""
    return read_snapshot(spark, data_dir, "raw_orders").where(period.contains_text())


def period_filter_date(
    spark: SparkSession, data_dir: str, period: Period = STANDARD_PERIOD
) -> DataFrame:
    """Return clean rows dated within the period."""
    return read_snapshot(spark, data_dir, "clean_orders", period)


def month_filter(
    spark: SparkSession, data_dir: str, day: date = CHECK_DATE
) -> DataFrame:
    """Return mart rows for the calendar month that contains ``day``."""
    return read_snapshot(spark, data_dir, "order_mart", Period.month_of(day))


def extract_order_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw order id with its numeric key, or null if it can't be parsed."""
    order_key = cleanse.cast_raw_columns()["order_id"].alias("order_key")
    return read_snapshot(spark, data_dir, "raw_orders").select(
        "ingest_seq", "order_id", order_key
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast date, quantity and price for rows where all three are well-formed. Failed casts yield null."""
    typed_columns = cleanse.cast_raw_columns()
    output_columns = [
        typed_columns[name].alias(name) for name in ("order_date", "quantity", "price")
    ]
    return _filter_raw_orders(spark, data_dir, "date", "quantity", "price").select(
        "ingest_seq", *output_columns
    )


def truncate_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows with their labels truncated to the clean table's column width."""
    return read_snapshot(spark, data_dir, "raw_orders").withColumns(
        cleanse.truncate_labels()
    )


def recompute_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all mart rows with ``total_amount`` recomputed as quantity times price."""
    return read_snapshot(spark, data_dir, "order_mart").withColumn(
        "total_amount", line_total("quantity", "price")
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw rows by order key, keeping the first ingested row whether or not it is valid."""
    keyed_df = read_snapshot(spark, data_dir, "raw_orders").withColumn(
        "order_key", cleanse.cast_raw_columns()["order_id"]
    )
    return deduplicate_keep_first(keyed_df.where(isnotnull("order_key")), ["order_key"])


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order ids that occur more than once across the whole mart."""
    return find_duplicate_keys(
        read_snapshot(spark, data_dir, "order_mart"), ["order_id"]
    )


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct candidate members of each dimension from the clean table."""
    return star.get_distinct_members(
        read_snapshot(spark, data_dir, "clean_orders"), DIMENSIONS
    )


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product names missing from the dimension, with the surrogate keys they would be assigned."""
    product_names = star.select_dimension_members(
        star.get_distinct_members(
            read_snapshot(spark, data_dir, "clean_orders"), [PRODUCT]
        ),
        PRODUCT,
    )
    return assign_ids_to_new_keys(
        product_names,
        read_snapshot(spark, data_dir, PRODUCT.table),
        [PRODUCT.member_column],
    )


def star_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clean rows with their five dimension ids."""
    return star.with_member_ids(
        read_snapshot(spark, data_dir, "clean_orders"), read_dimensions(spark, data_dir)
    )


def bridge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (product id, category id) pairs that occur in the clean table."""
    products, categories = read_dimensions(
        spark, data_dir, [PRODUCT, CATEGORY]
    ).values()
    return star.get_bridge_pairs(
        read_snapshot(spark, data_dir, "clean_orders"), products, categories
    )
