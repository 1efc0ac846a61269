"""Erase the ids of long-inactive customers while preserving their orders and all totals."""

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, every, when

from ordermill.functions.dates import month_of
from ordermill.functions.text import normalize_text, has_text
from ordermill.operators.frames import union_all
from ordermill.operators.lookup import lookup
from ordermill.plans.jobs import job
from ordermill.scratch import materialize, short_lived_scratch
from ordermill.session import run_concurrently
from ordermill.sources.table import Table
from ordermill.sources.warehouse import Warehouse

ERASED_PLACEHOLDER = "erased"
CUSTOMER_TABLES = ("raw_orders", "clean_orders", "order_mart", "mart_replica")


@dataclass(frozen=True)
class ErasureReport:
    """Changed row counts by table, and the folders of older versions that may still contain erased ids.

    The library never deletes table files, so the erasure is complete only once those folders are expired.
    """

    rows_changed: dict[str, int]
    folders_to_expire: list[str] = field(repr=False)


def _normalized_customer_id() -> Column:
    return when(has_text("customer_id"), normalize_text("customer_id")).alias(
        "customer"
    )


def _activity_date(table: Table) -> Column:
    return col(table.date_column or "received_at").cast("date")


@job
def erase_inactive_customers(warehouse: Warehouse, cutoff: date) -> ErasureReport:
    """Mask the id of each customer whose rows across all four tables are all dated before ``cutoff``.

    Ids are matched ignoring case and padding, and a customer with any null-dated row counts as active.
    A partially erased customer's remaining rows are still before the cutoff, so a retry after an
    interruption selects the same customers without persisting a list of them.
    """
    tables = {name: warehouse.table(name) for name in CUSTOMER_TABLES}
    with short_lived_scratch(warehouse.spark):
        activity = union_all(
            table.read().select(
                _normalized_customer_id(), _activity_date(table).alias("day")
            )
            for table in tables.values()
        )
        by_customer = activity.dropna(subset="customer").groupBy("customer")
        is_inactive = every((col("day") < cutoff).eqNullSafe(True)).alias("is_inactive")
        inactive_customers = materialize(
            by_customer.agg(is_inactive).where("is_inactive")
        )
        changed_counts = run_concurrently(
            warehouse.spark,
            lambda table: _erase_customer_ids(table, inactive_customers),
            list(tables.values()),
        )
    folders_to_expire = [
        folder for table in tables.values() for folder in table.unused_folders()
    ]
    return ErasureReport(
        dict(zip(tables, changed_counts, strict=True)), folders_to_expire
    )


def _erase_customer_ids(table: Table, inactive_customers: DataFrame) -> int:
    """Rewrite the months that contain an id to erase. Returns the number of rows changed.

    A table with an origin is fully overwritten to detach it from that origin, which still contains the ids.
    """

    def flag_inactive(df: DataFrame) -> DataFrame:
        return lookup(
            df.select("*", _normalized_customer_id()), inactive_customers, ["customer"]
        )

    def mask_ids(df: DataFrame) -> DataFrame:
        return flag_inactive(df).withColumn(
            "customer_id",
            coalesce(when(col("is_inactive"), ERASED_PLACEHOLDER), "customer_id"),
        )

    rows_to_mask = flag_inactive(table.read()).where(
        col("is_inactive") & (col("customer_id") != ERASED_PLACEHOLDER)
    )
    counts_by_month = dict(
        rows_to_mask.groupBy(month_of(_activity_date(table))).count().collect()
    )
    if counts_by_month and table.date_column and not table.manifest().origin:
        table.replace_months(counts_by_month, mask_ids(table.read(counts_by_month)))
    elif counts_by_month:
        table.overwrite(mask_ids(table.read()))
    return sum(counts_by_month.values())
