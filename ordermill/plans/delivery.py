"""Jobs that deliver the mart downstream: replica sync, Parquet publishing and summary table refresh."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from ordermill import filesystem
from ordermill.functions.dates import Months, is_in_months, month_of
from ordermill.functions.numbers import sum_money
from ordermill.operators.compare import compare_by_month, find_mismatched_months
from ordermill.operators.frames import create_dataframe
from ordermill.plans.jobs import job
from ordermill.quality.checks import (
    COMPLETENESS,
    UNIQUENESS,
    Check,
    count_violations,
    build_standard_checks,
)
from ordermill.schemas import (
    DATE,
    LONG,
    MART_COLUMNS,
    MONEY,
    MONEY_SUM,
    ORDER_MART,
    TEXT,
    schema,
)
from ordermill.sources.table import CommitMetadata, Table, parse_partition_month
from ordermill.sources.warehouse import Warehouse

HELD_BACK_MONTHS_SCHEMA = schema(
    order_month=DATE, check_type=TEXT, row_count=LONG, violations=LONG
)
REVENUE_SUMMARY_SCHEMA = schema(
    order_month=DATE,
    product_name=TEXT,
    row_count=LONG,
    revenue=MONEY_SUM,
    max_amount=MONEY,
)

_SOURCE_VERSION_KEY = "built_from_version"


@dataclass(frozen=True)
class PublishReport:
    rows_written: int
    published_months: list[date]
    held_back_months: list[date]


@job
def sync_replica(mart: Table, replica: Table) -> DataFrame:
    """Sync the replica with the mart by overwriting only the months that differ.

    Returns the pre-sync comparison and the ``sync_action`` taken for each month. Months are compared by
    checksum first, so only the rows of mismatched months are shuffled. Those months are read back
    afterwards to verify that the two tables match.
    """
    months = find_mismatched_months(mart.read(), replica.read(), MART_COLUMNS)
    row_counts = mart.read().groupBy(month_of().alias("order_month")).count()
    differences = compare_by_month(
        mart.read(months), replica.read(months), MART_COLUMNS
    )
    if months:
        replica.fed_from(mart, months).replace_months(months, mart.read(months))
        if still_mismatched := find_mismatched_months(
            mart.read(months), replica.read(months), MART_COLUMNS
        ):
            raise RuntimeError(
                f"the replica still differs from the mart in {still_mismatched}"
            )

    changed = differences.select(
        "order_month",
        col("source_rows").alias("mart_rows"),
        col("copy_rows").alias("replica_rows"),
        "missing_rows",
        "extra_rows",
        when(col("source_rows") == 0, "drop").otherwise("replace").alias("sync_action"),
    )
    unchanged = row_counts.where(~is_in_months(months, "order_month"))
    return changed.union(
        unchanged.select("order_month", "count", "count", lit(0), lit(0), lit("keep"))
    )


def _find_stale_months(
    source: Table, derived: Table, version_key: str = _SOURCE_VERSION_KEY
) -> tuple[Months | None, CommitMetadata]:
    """Return the months of ``source`` changed since ``derived`` was built, and the next build's commit metadata.

    ``None`` means all months. Tracking the source version lets a derived table catch up after any number
    of loads without being notified of them.
    """
    current_manifest = source.manifest()
    source_version = derived.manifest().notes.get(version_key)
    months = (
        current_manifest.months_changed_since(source.manifest(source_version))
        if source_version
        else None
    )
    return months, {version_key: current_manifest.version}


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read a published folder or one of its month partitions. Any Parquet reader returns the same rows."""
    return spark.read.schema(ORDER_MART).parquet(folder).select(*MART_COLUMNS)


def get_held_back_table(warehouse: Warehouse) -> Table:
    return warehouse.side_table("held_back_months", HELD_BACK_MONTHS_SCHEMA)


@job
def publish_checked_months(
    warehouse: Warehouse, folder: str, gates: Sequence[Check] | None = None
) -> PublishReport:
    """Publish the mart's months that pass the quality ``gates``, uniqueness and completeness by default.

    The folder contains only a plain Parquet partition ``month=YYYY-MM-01`` per published month. Validated
    rows are staged under ``<folder>.releases``, and each partition is then renamed into place as a whole.
    Unchanged months keep their files; months that now fail are unpublished. Replaced partitions are
    retained under ``releases`` for rollback. ``held_back_months`` is overwritten with the failed checks
    as the last step, so an interrupted run can simply be retried.
    """
    spark, folder = warehouse.spark, filesystem.qualify_path(warehouse.spark, folder)
    stale_months, metadata = _find_stale_months(
        warehouse.mart, get_held_back_table(warehouse), f"published:{folder}"
    )
    mart = warehouse.mart.read()
    dated_rows = mart.where(isnotnull("order_date")).withColumn(
        "order_month", month_of()
    )
    results = count_violations(
        dated_rows,
        gates or build_standard_checks(UNIQUENESS, COMPLETENESS),
        ["order_month"],
    ).collect()
    failures = [result for result in results if result.violations]
    held_back = {failure.order_month for failure in failures}
    passing = {result.order_month for result in results} - held_back

    filesystem.make_directory(spark, folder)
    published = {
        parse_partition_month(name)
        for name in filesystem.list_names(spark, folder)
        if name.startswith("month=")
    }
    unchanged = (
        set() if stale_months is None else (published & passing) - set(stale_months)
    )
    release_path = (
        f"{folder}.releases/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    )
    rows_to_publish = mart.where(is_in_months(passing - unchanged))
    warehouse.mart.fed_from(warehouse.mart, passing).by_month(
        rows_to_publish
    ).write.parquet(f"{release_path}/new", partitionBy="month")
    for month in sorted((published | passing) - unchanged):
        if month in published:
            filesystem.move(
                spark,
                f"{folder}/month={month}",
                f"{release_path}/replaced/month={month}",
            )
        if month in passing:
            filesystem.move(
                spark, f"{release_path}/new/month={month}", f"{folder}/month={month}"
            )
    get_held_back_table(warehouse).overwrite(
        create_dataframe(spark, failures, HELD_BACK_MONTHS_SCHEMA).hint("rebalance"),
        metadata,
    )
    row_counts = {result.order_month: result.row_count for result in results}
    return PublishReport(
        sum(row_counts[month] for month in passing - unchanged),
        sorted(passing),
        sorted(held_back),
    )


def refresh_monthly_summary(
    source: Table, summary: Table, aggregate: Callable[[DataFrame], DataFrame]
) -> int:
    """Recompute the months of ``summary`` whose ``source`` files changed. Returns the number of rows written."""
    months, metadata = _find_stale_months(source, summary)
    if months is None:
        return summary.overwrite(aggregate(source.read()), metadata).count()
    return (
        summary.replace_months(months, aggregate(source.read(months)), metadata).count()
        if months
        else 0
    )


def monthly_product_revenue(mart: DataFrame) -> DataFrame:
    """Aggregate row count, revenue and maximum order amount by month and product name, excluding null dates."""
    return (
        mart.where(isnotnull("order_date"))
        .groupBy(month_of().alias("order_month"), "product_name")
        .agg(
            count("*").alias("row_count"),
            sum_money().alias("revenue"),
            F.max("total_amount").alias("max_amount"),
        )
    )


def get_revenue_summary_table(warehouse: Warehouse) -> Table:
    return warehouse.side_table(
        "revenue_summary", REVENUE_SUMMARY_SCHEMA, "order_month"
    )


@job
def refresh_revenue_summary(warehouse: Warehouse) -> int:
    """Build the monthly product summary, or incrementally refresh its stale months from the mart."""
    return refresh_monthly_summary(
        warehouse.mart, get_revenue_summary_table(warehouse), monthly_product_revenue
    )
