"""Standalone queries over a snapshot for each read, write and defect injection operation. Writes go to a sandbox."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import star
from ordermill.operators.frames import create_dataframe
from ordermill.operators.landing import cast_to_string, exceeds_max_length
from ordermill.period import RELOAD_PERIOD, Period
from ordermill.schemas import LONG, PRODUCT, TEXT, schema
from ordermill.sources import synthetic
from ordermill.sources.merging import insert_absent
from ordermill.sources.snapshot import read_snapshot
from ordermill.sources.warehouse import Warehouse


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored clean table with its declared schema."""
    return Warehouse.sandbox(spark, data_dir, ["clean_orders"]).clean.read()


def land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the next batch into a new landing table as strings and return the table's rows."""
    raw_table = Warehouse.sandbox(spark).raw
    raw_table.overwrite(
        cast_to_string(read_snapshot(spark, data_dir, "order_feed")).where(
            ~exceeds_max_length()
        )
    )
    return raw_table.read()


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the replica from the mart and return the result."""
    replica = Warehouse.sandbox(spark, data_dir, ["mart_replica"]).table("mart_replica")
    replica.overwrite(read_snapshot(spark, data_dir, "order_mart"))
    return replica.read()


def replace_period(
    spark: SparkSession, data_dir: str, period: Period = RELOAD_PERIOD
) -> DataFrame:
    """Reload one period of the replica from the mart and return the whole replica."""
    replica = Warehouse.sandbox(spark, data_dir, ["mart_replica"]).table("mart_replica")
    replica.replace_period(period, read_snapshot(spark, data_dir, "order_mart", period))
    return replica.read()


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the whole mart to the replica without deduplicating and return the result."""
    replica = Warehouse.sandbox(spark, data_dir, ["mart_replica"]).table("mart_replica")
    replica.append(read_snapshot(spark, data_dir, "order_mart"))
    return replica.read()


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the mart's new product names into the product dimension and return the dimension."""
    product_table = Warehouse.sandbox(spark, data_dir, [PRODUCT.table]).table(
        PRODUCT.table
    )
    members_df = star.get_distinct_members(
        read_snapshot(spark, data_dir, "order_mart"), [PRODUCT]
    )
    insert_absent(
        product_table,
        star.select_dimension_members(members_df, PRODUCT),
        [PRODUCT.member_column],
    )
    return product_table.read()


def load_row_count(
    spark: SparkSession, data_dir: str, period: Period = RELOAD_PERIOD
) -> DataFrame:
    """Return the written row counts reported by a full load of the replica and a subsequent period load."""
    mart_df = read_snapshot(spark, data_dir, "order_mart")
    replica = Warehouse.sandbox(spark).table("mart_replica")
    full_count = replica.overwrite(mart_df).count()
    period_count = replica.replace_period(
        period, read_snapshot(spark, data_dir, "order_mart", period)
    ).count()
    return create_dataframe(
        spark,
        [("full", full_count), ("period", period_count)],
        schema(load=TEXT, rows_written=LONG),
    )


def inject_defects(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    rates: Mapping[str, float] = synthetic.DEFECT_RATES,
) -> DataFrame:
    """Return the landing table's rows with defects injected at the given rates."""
    return synthetic.inject_defects(
        read_snapshot(spark, data_dir, "raw_orders"), seed, rates
    )
