"""Jobs that load the clean table from the landing table."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ordermill.functions.dates import month_of
from ordermill.operators.cleanse import (
    FULL_REBUILD_RULES,
    PERIOD_RULES,
    CleanseRules,
    cleanse,
    cleanse_each_month,
    get_rejected_rows,
    get_valid_orders,
)
from ordermill.operators.frames import collect_distinct_months
from ordermill.operators.ranking import keep_last
from ordermill.period import Period
from ordermill.plans.jobs import job
from ordermill.schemas import LONG, ORDER_COLUMNS, RAW_ORDERS, TEXT, schema
from ordermill.scratch import materialize
from ordermill.sources.merging import replace_orders, read_stored_orders
from ordermill.sources.table import Table
from ordermill.sources.warehouse import Warehouse

QUARANTINE_SCHEMA = schema(RAW_ORDERS, reason=TEXT, kept_seq=LONG)


@dataclass(frozen=True)
class LateReloadReport:
    months: list[date]
    loaded: int


def get_quarantine_table(warehouse: Warehouse) -> Table:
    return warehouse.side_table("quarantine", QUARANTINE_SCHEMA)


@job
def rebuild_clean(
    warehouse: Warehouse, rules: CleanseRules = FULL_REBUILD_RULES
) -> int:
    """Overwrite the clean table with each order's first valid row. Returns the number of rows loaded."""
    return warehouse.clean.overwrite(cleanse(warehouse.raw.read(), rules)).count()


@job
def reload_clean_period(
    warehouse: Warehouse, period: Period, rules: CleanseRules = PERIOD_RULES
) -> int:
    """Overwrite one period of the clean table. Returns the number of rows loaded.

    Orders are deduplicated within the period only, so an id already stored outside it is loaded again.
    """
    return warehouse.clean.replace_period(
        period, cleanse(warehouse.raw.read(), rules, period)
    ).count()


@job
def quarantine_rejects(
    warehouse: Warehouse, period: Period, rules: CleanseRules = PERIOD_RULES
) -> int:
    """Overwrite the quarantine table with the raw rows rejected by cleansing ``period``. Returns their count."""
    return (
        get_quarantine_table(warehouse)
        .overwrite(get_rejected_rows(warehouse.raw.read(), rules, period))
        .count()
    )


def backfill(
    warehouse: Warehouse,
    period: Period,
    run_id: str,
    months_per_step: int = 12,
    rules: CleanseRules = PERIOD_RULES,
) -> Iterator[dict[date, int]]:
    """Load each calendar month of ``period`` independently, yielding each step's row counts by month.

    Each step scans the landing table once for all its months. Completed months are checkpointed in the
    same commit as their rows, so a later call with the same ``run_id`` resumes exactly where this stopped.
    """
    clean_table = warehouse.clean
    checkpoint_key = f"backfill:{run_id}"
    completed_months = clean_table.manifest().notes.get(checkpoint_key, [])
    pending_months = [
        month for month in period.months() if month.isoformat() not in completed_months
    ]
    for offset in range(0, len(pending_months), months_per_step):
        months = pending_months[offset : offset + months_per_step]
        completed_months = completed_months + [month.isoformat() for month in months]
        cleansed = cleanse_each_month(warehouse.raw.read(), months, rules)
        loaded = clean_table.replace_months(
            months, cleansed, {checkpoint_key: completed_months}
        )
        yield dict.fromkeys(months, 0) | dict(
            loaded.groupBy(month_of()).count().collect()
        )


@job
def reload_late_months(
    warehouse: Warehouse, closed_on: date, rules: CleanseRules = PERIOD_RULES
) -> LateReloadReport:
    """Reload only the months with a valid order dated before ``closed_on`` but received on or after it."""
    raw = warehouse.raw.read()
    closed_period = Period(date.min, closed_on - timedelta(days=1))
    received_since_close = raw.where(
        col("received_at") >= lit(closed_on).cast("timestamp_ntz")
    )
    months = collect_distinct_months(
        get_valid_orders(received_since_close, rules, closed_period)
    )
    if not months:
        return LateReloadReport([], 0)
    loaded = warehouse.clean.replace_months(
        months, cleanse_each_month(raw, months, rules)
    )
    return LateReloadReport(months, loaded.count())


@job
def merge_corrections(
    warehouse: Warehouse, rules: CleanseRules = PERIOD_RULES
) -> DataFrame:
    """Upsert each order's latest valid row into the clean table, replacing its existing rows in any month.

    Returns each merged ``order_id`` with its ``merge_action``: ``replaced`` or ``inserted``.
    """
    merge_key = ["order_id"]
    versions = get_valid_orders(warehouse.raw.read(), rules).select(
        "ingest_seq", *ORDER_COLUMNS
    )
    latest = materialize(keep_last(versions, merge_key).drop("ingest_seq"))
    existing = materialize(
        read_stored_orders(warehouse.clean, latest).select(*merge_key, "order_date")
    )
    replace_orders(warehouse.clean, existing, latest)
    replaced = (
        existing.select(*merge_key)
        .distinct()
        .withColumn("merge_action", lit("replaced"))
    )
    return (
        latest.select(*merge_key)
        .join(replaced, merge_key, "left")
        .fillna("inserted", ["merge_action"])
    )
