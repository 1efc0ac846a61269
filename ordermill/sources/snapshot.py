"""Read-only access to a point-in-time snapshot of the warehouse tables.

A snapshot is either a folder with one exported ``<table>.parquet`` per table or the root of a live warehouse.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermill.period import Period
from ordermill.schemas import DATE_COLUMNS, DIMENSIONS, SNAPSHOT_TABLES, Dimension
from ordermill.sources.table import Table


def snapshot_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def is_exported(spark: SparkSession, data_dir: str, table: str) -> bool:
    return not _get_stored_table(spark, data_dir, table).manifest().version


def _get_stored_table(spark: SparkSession, data_dir: str, table: str) -> Table:
    return Table(
        spark, f"{data_dir}/{table}", SNAPSHOT_TABLES[table], DATE_COLUMNS.get(table)
    )


def read_snapshot(
    spark: SparkSession, data_dir: str, table: str, period: Period | None = None
) -> DataFrame:
    """Read a table with its declared schema, optionally filtering to ``period`` and pruning other month partitions."""
    if is_exported(spark, data_dir, table):
        df = spark.read.schema(SNAPSHOT_TABLES[table]).parquet(
            snapshot_path(data_dir, table)
        )
        return df.where(period.contains(DATE_COLUMNS[table])) if period else df
    stored_table = _get_stored_table(spark, data_dir, table)
    return stored_table.read_period(period) if period else stored_table.read()


def read_dimensions(
    spark: SparkSession, data_dir: str, dimensions: Sequence[Dimension] = DIMENSIONS
) -> dict[Dimension, DataFrame]:
    return {
        dimension: read_snapshot(spark, data_dir, dimension.table)
        for dimension in dimensions
    }
