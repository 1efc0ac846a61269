"""Audits of key uniqueness, referential integrity and cross-layer consistency, which file storage does not enforce."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from ordermill.functions.logic import all_of
from ordermill.functions.text import has_text
from ordermill.operators import star
from ordermill.operators.cleanse import (
    PERIOD_RULES,
    CleanseRules,
    cast_raw_columns,
    get_valid_orders,
)
from ordermill.operators.compare import compare_by_month
from ordermill.operators.frames import explode_records, union_all
from ordermill.operators.keys import find_duplicate_keys
from ordermill.operators.lookup import lookup
from ordermill.schemas import BRIDGE_KEY, CATEGORY, DIMENSIONS, ORDER_COLUMNS, PRODUCT

TableReader = Callable[[str], DataFrame]


class UniqueKey(NamedTuple):
    table: str
    columns: Sequence[str]


class ForeignKey(NamedTuple):
    """A column that references the ``id`` of a parent table."""

    table: str
    column: str
    parent: str


DECLARED_KEYS = (
    *(
        UniqueKey(dimension.table, [column])
        for dimension in DIMENSIONS
        for column in dimension.schema.names
    ),
    UniqueKey("name_category", ["id"]),
    UniqueKey("name_category", BRIDGE_KEY),
    UniqueKey("dq_log", ["check_id"]),
)
CANDIDATE_KEYS = (
    UniqueKey("clean_orders", ["order_id"]),
    UniqueKey("order_mart", ["order_id", "order_date"]),
)

FOREIGN_KEYS = (
    *(
        ForeignKey("order_mart", dimension.id_column, dimension.table)
        for dimension in DIMENSIONS
    ),
    *(
        ForeignKey("name_category", dimension.id_column, dimension.table)
        for dimension in (PRODUCT, CATEGORY)
    ),
)


def _count_rows_where(condition: Column) -> Column:
    """Sum the ``count`` column over the pre-aggregated groups that match the condition."""
    return coalesce(F.sum(when(condition, col("count"))), lit(0))


def audit_keys(read_table: TableReader, keys: Sequence[UniqueKey]) -> DataFrame:
    """Count null-key rows and duplicate non-null values for each key, and report whether the constraint ``holds``."""

    def audit_key(key: UniqueKey) -> DataFrame:
        is_complete = all_of(isnotnull(name) for name in key.columns)
        key_counts = read_table(key.table).groupBy(*key.columns).count()
        return key_counts.agg(
            lit(key.table).alias("table_name"),
            lit(",".join(key.columns)).alias("key_columns"),
            _count_rows_where(lit(True)).alias("row_count"),
            _count_rows_where(~is_complete).alias("null_rows"),
            count_if(is_complete & (col("count") > 1)).alias("duplicate_keys"),
            (_count_rows_where(is_complete) - count_if(is_complete)).alias(
                "surplus_rows"
            ),
        )

    is_valid_key = (col("null_rows") == 0) & (col("duplicate_keys") == 0)
    return union_all(map(audit_key, keys)).withColumn("holds", is_valid_key)


def audit_foreign_keys(
    read_table: TableReader, keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count non-null references, orphan rows and distinct orphan IDs for each foreign key.

    Rows are aggregated by ID before the join, so a hot key contributes only one row to it.
    """

    def audit_key(key: ForeignKey) -> DataFrame:
        id_counts = (
            read_table(key.table)
            .where(isnotnull(key.column))
            .groupBy(col(key.column).alias("id"))
            .count()
        )
        parent_ids = read_table(key.parent).select("id", lit(True).alias("has_parent"))
        is_orphan = isnull("has_parent")
        return id_counts.join(parent_ids, "id", "left").agg(
            lit(key.table).alias("child_table"),
            lit(key.column).alias("child_column"),
            _count_rows_where(lit(True)).alias("checked_rows"),
            _count_rows_where(is_orphan).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_ids"),
        )

    return union_all(map(audit_key, keys))


def find_duplicate_orders(mart: DataFrame) -> DataFrame:
    """Return order IDs that appear in multiple rows.

    A ``distinct_rows`` of 1 indicates exact duplicates from a reload; a higher value indicates conflicting rows.
    """
    duplicate_ids = find_duplicate_keys(mart, ["order_id"]).drop("row_count")
    versions = (
        lookup(mart, duplicate_ids, ["order_id"], "left_semi", nulls_match=True)
        .groupBy(*mart.columns)
        .count()
    )
    return versions.groupBy("order_id").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("distinct_rows"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def reconcile(clean: DataFrame, mart: DataFrame) -> DataFrame:
    """Compare the clean table with the mart by month: row counts, amounts and rows present on only one side."""
    return compare_by_month(clean, mart, ORDER_COLUMNS).withColumnsRenamed(
        {
            "source_rows": "clean_rows",
            "copy_rows": "mart_rows",
            "source_amount": "clean_amount",
            "copy_amount": "mart_amount",
        }
    )


def find_missing_orders(
    read_table: TableReader, rules: CleanseRules = PERIOD_RULES
) -> DataFrame:
    """Return ingested order IDs that are missing from a downstream layer, with their row count in each layer.

    ``lost_at`` is the first layer with no rows for the order. All layers are counted in a single aggregation.
    """
    raw = read_table("raw_orders")
    layers = {
        "raw": raw.select(cast_raw_columns()["order_id"].alias("order_id")),
        "valid": get_valid_orders(raw, rules),
        "clean": read_table("clean_orders"),
        "mart": read_table("order_mart"),
        "replica": read_table("mart_replica"),
    }
    ids_by_layer = union_all(
        df.select("order_id", lit(layer).alias("layer")) for layer, df in layers.items()
    )
    counts = [
        count_if(col("layer") == layer).alias(f"{layer}_rows") for layer in layers
    ]
    lost_at = coalesce(*(when(col(f"{layer}_rows") == 0, layer) for layer in layers))
    return (
        ids_by_layer.dropna()
        .groupBy("order_id")
        .agg(*counts)
        .withColumn("lost_at", lost_at)
        .where(lost_at != "raw")
    )


def summarize_member_usage(
    mart: DataFrame, dimensions: star.DimensionFrames
) -> DataFrame:
    """Summarize the mart rows that reference each dimension member.

    Reports their count, their date range and how many have a denormalized value that differs from the member.
    """
    join_key = ["dimension", "id"]
    references = explode_records(
        {
            "dimension": lit(dimension.column),
            "id": col(dimension.id_column),
            "value": col(dimension.column).cast("string"),
        }
        for dimension in dimensions
    )
    reference_counts = (
        mart.select("order_date", references)
        .where(isnotnull("id"))
        .groupBy(*join_key, "value")
        .agg(
            count("*").alias("count"),
            F.min("order_date").alias("first"),
            F.max("order_date").alias("last"),
        )
    )
    members = star.union_dimensions(dimensions)
    usage = (
        lookup(reference_counts, members, join_key, "inner")
        .groupBy(*join_key)
        .agg(
            F.sum("count").alias("mart_rows"),
            _count_rows_where(~col("value").eqNullSafe(col("member"))).alias(
                "mismatched_rows"
            ),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
        )
    )
    return members.join(usage, join_key, "left").fillna(
        0, ["mart_rows", "mismatched_rows"]
    )


def find_category_conflicts(orders: DataFrame) -> DataFrame:
    """Return products sold under multiple categories, each with its most frequent category."""
    categorized_orders = orders.where(
        has_text("product_name") & has_text("product_category")
    )
    return (
        categorized_orders.groupBy("product_name", "product_category")
        .count()
        .groupBy("product_name")
        .agg(
            count("*").alias("categories"),
            F.sum("count").alias("row_count"),
            min_by("product_category", struct(-col("count"), "product_category")).alias(
                "main_category"
            ),
            (F.max("count") / F.sum("count")).alias("main_share"),
        )
        .where(col("categories") > 1)
    )
