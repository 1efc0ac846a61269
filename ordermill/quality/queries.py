"""Data quality checks, audits and profiles, each run from a Spark session and a snapshot directory."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.gaps import find_missing_ranges
from ordermill.operators.repair import find_recoverable_rows
from ordermill.period import STANDARD_PERIOD, Period
from ordermill.quality import (
    anomalies,
    checks,
    cleanse_reports,
    integrity,
    profiling,
    suite,
    track_record,
)
from ordermill.sources.snapshot import read_dimensions, read_snapshot
from ordermill.sources.warehouse import Warehouse

# Default log timestamp for checks of the standard period: the morning after the period ends.
LOGGED_AT = datetime(2025, 2, 1, 6)


def _read_mart_period(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    return read_snapshot(spark, data_dir, "order_mart", period)


def _run_single_check(
    spark: SparkSession, data_dir: str, check_type: str, period: Period
) -> DataFrame:
    counts_df = checks.count_violations(
        _read_mart_period(spark, data_dir, period),
        checks.build_standard_checks(check_type),
    )
    return counts_df.withColumn("status", checks.verdict())


def dq_uniqueness(
    spark: SparkSession, data_dir: str, period: Period = STANDARD_PERIOD
) -> DataFrame:
    """Count duplicate order ids in the mart for the given period."""
    return _run_single_check(spark, data_dir, checks.UNIQUENESS, period)


def dq_completeness(
    spark: SparkSession, data_dir: str, period: Period = STANDARD_PERIOD
) -> DataFrame:
    """Count rows with a null order id or total."""
    return _run_single_check(spark, data_dir, checks.COMPLETENESS, period)


def dq_validity(
    spark: SparkSession, data_dir: str, period: Period = STANDARD_PERIOD
) -> DataFrame:
    """Count rows with an invalid status."""
    return _run_single_check(spark, data_dir, checks.VALIDITY, period)


def dq_accuracy(
    spark: SparkSession, data_dir: str, period: Period = STANDARD_PERIOD
) -> DataFrame:
    """Count rows whose total differs from price times quantity."""
    return _run_single_check(spark, data_dir, checks.ACCURACY, period)


def dq_consistency(
    spark: SparkSession, data_dir: str, period: Period = STANDARD_PERIOD
) -> DataFrame:
    """Count cancelled orders with a non-zero total."""
    return _run_single_check(spark, data_dir, checks.CONSISTENCY, period)


def dq_result_log(
    spark: SparkSession, data_dir: str, logged_at: datetime = LOGGED_AT
) -> DataFrame:
    """Append the standard period's results to a sandbox check log at ``logged_at`` and return the full log."""
    log_table = Warehouse.sandbox(spark, data_dir, ["dq_log"]).dq_log
    results = suite.evaluate_checks(
        partial(_read_mart_period, spark, data_dir, STANDARD_PERIOD),
        checks.build_standard_checks(),
    )
    suite.log_results(log_table, "order_mart", results, logged_at)
    return log_table.read()


def dq_checks_by_month(
    spark: SparkSession, data_dir: str, period: Period = STANDARD_PERIOD
) -> DataFrame:
    """Run the five standard checks on each month of the mart to show when data quality degraded."""
    return checks.build_monthly_scorecard(
        _read_mart_period(spark, data_dir, period),
        period,
        checks.build_standard_checks(),
    )


def dq_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest result and run statistics for each view and check."""
    return track_record.get_latest_status(read_snapshot(spark, data_dir, "dq_log"))


def dq_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive check failures into incidents with a start time, peak count and resolution time."""
    return track_record.find_failure_streaks(read_snapshot(spark, data_dir, "dq_log"))


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned foreign keys in the mart and bridge tables, per relationship."""
    return integrity.audit_foreign_keys(partial(read_snapshot, spark, data_dir))


def key_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and duplicates in the declared keys and in the candidate keys for orders."""
    keys = [*integrity.DECLARED_KEYS, *integrity.CANDIDATE_KEYS]
    return integrity.audit_keys(partial(read_snapshot, spark, data_dir), keys)


def duplicate_order_ids(
    spark: SparkSession, data_dir: str, period: Period = STANDARD_PERIOD
) -> DataFrame:
    """Return the order ids that violate the uniqueness check."""
    return integrity.find_duplicate_orders(_read_mart_period(spark, data_dir, period))


def reconcile_clean_with_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the mart with the clean table by month."""
    clean_df = read_snapshot(spark, data_dir, "clean_orders")
    mart_df = read_snapshot(spark, data_dir, "order_mart")
    return integrity.reconcile(clean_df, mart_df)


def trace_lost_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw orders missing from a downstream layer, and the first stage at which each is missing."""
    return integrity.find_missing_orders(partial(read_snapshot, spark, data_dir))


def dimension_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize mart references to each dimension member to expose unused members and mismatched ids."""
    return integrity.summarize_member_usage(
        read_snapshot(spark, data_dir, "order_mart"), read_dimensions(spark, data_dir)
    )


def product_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products sold under more than one category."""
    return integrity.find_category_conflicts(
        read_snapshot(spark, data_dir, "clean_orders")
    )


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the landing table."""
    return profiling.profile_columns(read_snapshot(spark, data_dir, "raw_orders"))


def raw_value_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of raw ids, dates and numbers."""
    return profiling.profile_value_formats(read_snapshot(spark, data_dir, "raw_orders"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in the landing table, such as placeholder ids, shared accounts and dominant products."""
    return profiling.find_frequent_values(read_snapshot(spark, data_dir, "raw_orders"))


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of raw rows from each arrival month for manual review."""
    return profiling.sample_by_month(
        read_snapshot(spark, data_dir, "raw_orders"), size, seed
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay statistics for each order month."""
    return profiling.compute_arrival_delays(
        read_snapshot(spark, data_dir, "raw_orders")
    )


def recover_category_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest valid category for rows rejected for an invalid category."""
    return profiling.find_category_typos(read_snapshot(spark, data_dir, "raw_orders"))


def recoverable_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected rows that become valid after format repair, as they would be loaded."""
    return find_recoverable_rows(read_snapshot(spark, data_dir, "raw_orders"))


def cleanse_row_counts(
    spark: SparkSession, data_dir: str, period: Period = STANDARD_PERIOD
) -> DataFrame:
    """Count raw rows by arrival month and cleanse outcome for the given period."""
    return cleanse_reports.count_row_outcomes(
        read_snapshot(spark, data_dir, "raw_orders"), period
    )


def preview_period_reload(
    spark: SparkSession, data_dir: str, period: Period = STANDARD_PERIOD
) -> DataFrame:
    """Preview the changes that reloading a period would make to the clean table."""
    raw_df = read_snapshot(spark, data_dir, "raw_orders")
    clean_df = read_snapshot(spark, data_dir, "clean_orders", period)
    return cleanse_reports.preview_reload(raw_df, clean_df, period)


def resend_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders sent more than once and the columns in which their duplicates differ."""
    return cleanse_reports.find_resend_conflicts(
        read_snapshot(spark, data_dir, "raw_orders")
    )


def raw_total_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose source total differs from the total computed by the cleanse, with the difference."""
    return cleanse_reports.find_total_discrepancies(
        read_snapshot(spark, data_dir, "raw_orders")
    )


def daily_volume_anomalies(
    spark: SparkSession, data_dir: str, period: Period = STANDARD_PERIOD, weeks: int = 4
) -> DataFrame:
    """Return daily mart row counts, flagging days that suggest a missed or duplicate load."""
    extended_period = Period(period.start - timedelta(weeks=weeks), period.end)
    return anomalies.detect_volume_anomalies(
        _read_mart_period(spark, data_dir, extended_period), period, weeks
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that are valid but far from the product's median price."""
    return anomalies.detect_price_outliers(
        read_snapshot(spark, data_dir, "clean_orders")
    )


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the category, product, region and status distributions."""
    return anomalies.compute_distribution_drift(
        read_snapshot(spark, data_dir, "clean_orders")
    )


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of order ids missing from the clean table."""
    return find_missing_ranges(
        read_snapshot(spark, data_dir, "clean_orders"), "order_id"
    )
