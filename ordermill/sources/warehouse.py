"""Access to a warehouse's tables, which share a root folder and a catalog namespace."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill import scratch
from ordermill.schemas import (
    DATE_COLUMNS,
    DIMENSIONS,
    MART_COLUMNS,
    SNAPSHOT_TABLES,
    WAREHOUSE_TABLES,
    Dimension,
)
from ordermill.sources import catalog
from ordermill.sources.snapshot import is_exported, read_snapshot, snapshot_path
from ordermill.sources.table import Table


@dataclass(frozen=True)
class Warehouse:
    """A stateless warehouse handle. Instances with the same ``root`` see the same tables."""

    spark: SparkSession
    root: str
    namespace: str = "dwh"

    @classmethod
    def sandbox(
        cls, spark: SparkSession, data_dir: str = "", tables: Sequence[str] = ()
    ) -> Self:
        """Create a temporary warehouse seeded with ``tables`` from a snapshot. Exported tables are copy-on-write.

        Its files are deleted when the application ends. If a job creates the namespace, a persistent metastore keeps it.
        """
        warehouse = cls(
            spark,
            scratch.new_scratch_path(spark, "warehouse"),
            f"sandbox_{uuid4().hex[:12]}",
        )
        for name in tables:
            if is_exported(spark, data_dir, name):
                warehouse.table(name).create(origin=snapshot_path(data_dir, name))
            else:
                warehouse.table(name).overwrite(read_snapshot(spark, data_dir, name))
        return warehouse

    def table(self, name: str) -> Table:
        """Return the declared table with the given name."""
        return self.side_table(name, SNAPSHOT_TABLES[name], DATE_COLUMNS.get(name))

    def side_table(
        self, name: str, schema: StructType, date_column: str | None = None
    ) -> Table:
        """Return an auxiliary table stored alongside the declared ones, such as a quarantine or summary table."""
        sync_catalog = partial(catalog.follow_change, name=f"{self.namespace}.{name}")
        return Table(
            self.spark,
            f"{self.root}/{name}",
            schema,
            date_column,
            after_change=sync_catalog,
        )

    @property
    def raw(self) -> Table:
        return self.table("raw_orders")

    @property
    def clean(self) -> Table:
        return self.table("clean_orders")

    @property
    def bridge(self) -> Table:
        return self.table("name_category")

    @property
    def mart(self) -> Table:
        return self.table("order_mart")

    @property
    def dq_log(self) -> Table:
        return self.table("dq_log")

    def read_dimensions(
        self, dimensions: Sequence[Dimension] = DIMENSIONS
    ) -> dict[Dimension, DataFrame]:
        return {
            dimension: self.table(dimension.table).read() for dimension in dimensions
        }

    def ensure_tables(self) -> list[str]:
        """Create the namespace and any missing tables, register all tables, and return the names of those created."""
        created = [name for name in WAREHOUSE_TABLES if self.table(name).create()]
        for name in WAREHOUSE_TABLES:
            self.register(name)
        return created

    def register(self, name: str) -> str:
        """Register a declared table in the catalog and return its qualified name. Later loads keep it in sync."""
        qualified_name = f"{self.namespace}.{name}"
        catalog.create_namespace(self.spark, self.namespace, self.root)
        catalog.register_table(self.table(name), qualified_name)
        return qualified_name

    def define_mart_view(self) -> str:
        """Create or replace the mart view, which excludes the storage columns, and return its name."""
        view_name = f"{self.namespace}.order_mart_view"
        catalog.create_or_replace_view(
            self.spark, view_name, self.register("order_mart"), MART_COLUMNS
        )
        return view_name
