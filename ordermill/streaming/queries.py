"""Queries that replay a full snapshot table through each streaming job.

The table is split into several batches, and the job restarts from its checkpoint between them.
Each function returns the job's final output.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ordermill.schemas import DIMENSIONS
from ordermill.sources.snapshot import read_snapshot
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming import loads, monitors
from ordermill.streaming.replay import StreamingJob, replay

# A few partitions are enough because the state holds only one row per calendar day.
STATE_PARTITIONS = 4


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: StreamingJob,
    existing_tables: Sequence[str] = (),
) -> Warehouse:
    warehouse = Warehouse.sandbox(spark, data_dir, existing_tables)
    source_df = read_snapshot(spark, data_dir, table)
    time_column = "received_at" if "received_at" in source_df.columns else "order_date"
    replay(warehouse, job, source_df, time_column)
    return warehouse


def stream_cleanse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean orders table from a stream of raw rows."""
    return _run_replay(spark, data_dir, "raw_orders", loads.stream_cleanse).clean.read()


def stream_mart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new mart from a stream of clean orders, adding new members to the existing dimensions."""
    dimension_tables = [dimension.table for dimension in DIMENSIONS]
    return _run_replay(
        spark, data_dir, "clean_orders", loads.stream_mart, dimension_tables
    ).mart.read()


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's current status after processing all its messages, including resends."""
    warehouse = _run_replay(spark, data_dir, "raw_orders", loads.stream_statuses)
    return (
        loads.order_status_table(warehouse)
        .read()
        .select(*loads.ORDER_STATUS_SCHEMA.names)
    )


def stream_dq_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts for the five data quality checks, computed from a stream of mart rows."""
    return monitors.check_counts_table(
        _run_replay(spark, data_dir, "order_mart", monitors.stream_check_counts)
    ).read()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by day and category, counting each order's latest version unless it is cancelled."""
    return monitors.daily_revenue_table(
        _run_replay(spark, data_dir, "raw_orders", monitors.stream_revenue)
    ).read()


def stream_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of invalid raw rows over sliding seven-day windows."""
    stream_session = spark.newSession()
    stream_session.conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS)
    warehouse = _run_replay(
        stream_session, data_dir, "raw_orders", monitors.stream_reject_rates
    )
    return monitors.reject_rates_table(replace(warehouse, spark=spark)).read()
