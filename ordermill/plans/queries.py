"""Sandboxed runs of each warehouse job against a snapshot.

Every function takes a session and a snapshot folder, runs its job in a sandbox seeded with the
snapshot's tables, and returns the job's output. The snapshot itself is never modified.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from ordermill.operators import star
from ordermill.operators.frames import union_all
from ordermill.operators.lookup import equi_join, lookup
from ordermill.period import (
    CHECK_DATE,
    CLOSING_DATE,
    INACTIVE_BEFORE,
    RELOAD_PERIOD,
    STANDARD_PERIOD,
    Period,
)
from ordermill.plans import cleansing, delivery, dimensions, erasure, landing, refresh
from ordermill.schemas import (
    BRIDGE_KEY,
    CATEGORY,
    DIMENSIONS,
    DQ_LOG,
    MART_COLUMNS,
    PRODUCT,
    REGION,
    STATUS,
    WAREHOUSE_TABLES,
)
from ordermill.scratch import new_scratch_path
from ordermill.sources.catalog import STORAGE_COLUMNS
from ordermill.sources.snapshot import read_snapshot
from ordermill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_DIMENSION_TABLES = [dimension.table for dimension in DIMENSIONS]
_STAR_TABLES = ["clean_orders", *_DIMENSION_TABLES, "order_mart"]


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the landing table with the next batch and return it."""
    warehouse = Warehouse.sandbox(spark, data_dir, ["raw_orders"])
    landing.land_batch(warehouse, read_snapshot(spark, data_dir, "order_feed"))
    return warehouse.raw.read()


def clean_orders_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean table from all raw rows and return it."""
    warehouse = Warehouse.sandbox(spark, data_dir, ["raw_orders", "clean_orders"])
    cleansing.rebuild_clean(warehouse)
    return warehouse.clean.read()


def clean_orders_period(
    spark: SparkSession, data_dir: str, period: Period = STANDARD_PERIOD
) -> DataFrame:
    """Reload one period and return the full clean table."""
    warehouse = Warehouse.sandbox(spark, data_dir, ["raw_orders", "clean_orders"])
    cleansing.reload_clean_period(warehouse, period)
    return warehouse.clean.read()


def quarantine_rejects(
    spark: SparkSession, data_dir: str, period: Period = STANDARD_PERIOD
) -> DataFrame:
    """Return each quarantined raw row's rejection reason and, for duplicates, the row kept instead."""
    warehouse = Warehouse.sandbox(spark, data_dir, ["raw_orders"])
    cleansing.quarantine_rejects(warehouse, period)
    return (
        cleansing.get_quarantine_table(warehouse)
        .read()
        .select("ingest_seq", "order_id", "reason", "kept_seq")
    )


def backfill_by_month(
    spark: SparkSession, data_dir: str, period: Period = STANDARD_PERIOD
) -> DataFrame:
    """Backfill a new clean table by month, interrupting the run halfway and resuming it, and return the table."""
    warehouse = Warehouse.sandbox(spark, data_dir, ["raw_orders"])
    months_per_step = len(period.months()) // 2 + 1
    logger.info(
        "loaded before the stop: %s",
        next(cleansing.backfill(warehouse, period, "history", months_per_step), {}),
    )
    for rows_per_month in cleansing.backfill(
        warehouse, period, "history", months_per_step
    ):
        logger.info("loaded after the restart: %s", rows_per_month)
    return warehouse.clean.read()


def reload_late_months(
    spark: SparkSession, data_dir: str, closed_on: date = CLOSING_DATE
) -> DataFrame:
    """Reload the closed months that have late-arriving orders and return the full clean table."""
    warehouse = Warehouse.sandbox(spark, data_dir, ["raw_orders", "clean_orders"])
    cleansing.reload_late_months(warehouse, closed_on)
    return warehouse.clean.read()


def upsert_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections and return the full clean table with each row's ``merge_action``."""
    warehouse = Warehouse.sandbox(spark, data_dir, ["raw_orders", "clean_orders"])
    merge_actions = cleansing.merge_corrections(warehouse)
    return lookup(warehouse.clean.read(), merge_actions, ["order_id"]).fillna(
        "kept", ["merge_action"]
    )


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend all five dimensions and return their members, each with its ``prior_id``."""
    warehouse = Warehouse.sandbox(
        spark, data_dir, ["clean_orders", *_DIMENSION_TABLES, "name_category"]
    )
    prior_ids = star.union_dimensions(warehouse.read_dimensions()).selectExpr(
        "dimension", "id", "id AS prior_id"
    )
    dimensions.build_dimensions(warehouse)
    return equi_join(
        star.union_dimensions(warehouse.read_dimensions()),
        prior_ids,
        ["dimension", "id"],
    )


def create_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category, status and region dimensions from scratch and return their members."""
    warehouse = Warehouse.sandbox(spark, data_dir, ["clean_orders"])
    target_dimensions = [CATEGORY, STATUS, REGION]
    dimensions.extend_dimensions(warehouse, warehouse.clean.read(), target_dimensions)
    return star.union_dimensions(
        warehouse.read_dimensions(target_dimensions)
    ).withColumnRenamed("member", "name")


def build_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing pairs and return the full bridge table with each pair's ``prior_id``."""
    warehouse = Warehouse.sandbox(
        spark,
        data_dir,
        ["clean_orders", PRODUCT.table, CATEGORY.table, "name_category"],
    )
    prior_ids = warehouse.bridge.read().selectExpr("id", "id AS prior_id")
    dimensions.extend_bridge(warehouse, warehouse.clean.read())
    return equi_join(
        warehouse.bridge.read().select(*BRIDGE_KEY, "id"), prior_ids, ["id"]
    )


def merge_dimension_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region and status member with the member it was merged into and its remapped mart row count."""
    return dimensions.merge_variants(
        Warehouse.sandbox(spark, data_dir, [REGION.table, STATUS.table, "order_mart"])
    )


def refresh_warehouse(
    spark: SparkSession, data_dir: str, period: Period = STANDARD_PERIOD
) -> DataFrame:
    """Refresh one period through every layer, starting from raw, and return the full mart."""
    warehouse = Warehouse.sandbox(spark, data_dir, list(WAREHOUSE_TABLES))
    refresh.refresh_warehouse(warehouse, period)
    return warehouse.mart.read()


def resume_first_build(
    spark: SparkSession, data_dir: str, period: Period = STANDARD_PERIOD
) -> DataFrame:
    """Interrupt an initial build right after the mart append, resume it, and return the row count per table."""
    warehouse = Warehouse.sandbox(spark)
    batch = read_snapshot(spark, data_dir, "order_feed")
    for stage, _ in refresh.run_batch_pipeline(warehouse, batch, period, "first"):
        if stage == "mart":
            break
    logger.info(
        "run after the restart: %s",
        dict(refresh.run_batch_pipeline(warehouse, batch, period, "first")),
    )
    return _summarize_tables(
        {name: warehouse.table(name).read() for name in WAREHOUSE_TABLES}
    ).drop("column_count")


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the missing tables in a warehouse that has only two, and summarize all ten with a ``created`` flag."""
    warehouse = Warehouse.sandbox(spark, data_dir, ["clean_orders", REGION.table])
    was_created = col("table_name").isin(warehouse.ensure_tables())
    tables = {
        name: spark.table(f"{warehouse.namespace}.{name}").drop(*STORAGE_COLUMNS)
        for name in WAREHOUSE_TABLES
    }
    return _summarize_tables(tables).select(
        "table_name", was_created.alias("created"), "column_count", "row_count"
    )


def sync_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the replica and return each month's differences from the mart and the ``sync_action`` taken."""
    warehouse = Warehouse.sandbox(spark, data_dir, ["order_mart", "mart_replica"])
    return delivery.sync_replica(warehouse.mart, warehouse.table("mart_replica"))


def publish_checked_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the months with unique ids and complete critical fields, and return the published rows."""
    warehouse = Warehouse.sandbox(spark, data_dir, ["order_mart"])
    folder = new_scratch_path(spark, "published")
    delivery.publish_checked_months(warehouse, folder)
    return delivery.read_published(spark, folder)


def erase_inactive_customers(
    spark: SparkSession, data_dir: str, cutoff: date = INACTIVE_BEFORE
) -> DataFrame:
    """Erase the ids of customers with no rows since ``cutoff`` and return row counts by table and customer id."""
    warehouse = Warehouse.sandbox(spark, data_dir, erasure.CUSTOMER_TABLES)
    erasure.erase_inactive_customers(warehouse, cutoff)
    customer_ids = union_all(
        warehouse.table(name)
        .read()
        .select(lit(name).alias("table_name"), "customer_id")
        for name in erasure.CUSTOMER_TABLES
    )
    return customer_ids.groupBy(*customer_ids.columns).agg(
        count("*").alias("row_count")
    )


def _summarize_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
        )
        for name, df in tables.items()
    )
