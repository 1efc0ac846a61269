"""Report entry points. Each takes a Spark session and a snapshot directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import customers, products, revenue, statuses
from ordermill.operators.spelling import cluster_spelling_variants
from ordermill.period import STANDARD_PERIOD, Period
from ordermill.schemas import CATEGORY, PRODUCT, REGION
from ordermill.sources.snapshot import read_dimensions, read_snapshot
from ordermill.sources.warehouse import Warehouse


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and revenue by month, category and region, with all subtotals."""
    categories, regions = read_dimensions(spark, data_dir, [CATEGORY, REGION]).values()
    return revenue.build_revenue_cube(
        read_snapshot(spark, data_dir, "order_mart"), categories, regions
    )


def daily_revenue_trend(
    spark: SparkSession, data_dir: str, period: Period = STANDARD_PERIOD
) -> DataFrame:
    """Return a gap-filled daily revenue series for each region."""
    return revenue.compute_daily_trend(
        read_snapshot(spark, data_dir, "order_mart"), period
    )


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cancellation rates and lost order value by year, region and category."""
    return revenue.compute_cancellation_rates(
        read_snapshot(spark, data_dir, "order_mart")
    )


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order amount percentiles per category and region, for setting outlier thresholds."""
    return revenue.estimate_amount_percentiles(
        read_snapshot(spark, data_dir, "order_mart")
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each category and quarter."""
    return products.top_products(read_snapshot(spark, data_dir, "order_mart"))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of revenue."""
    return products.classify_products_abc(read_snapshot(spark, data_dir, "order_mart"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought by the same customers, with their lift."""
    return products.find_co_purchased_products(
        read_snapshot(spark, data_dir, "clean_orders")
    )


def product_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of product names as candidates for merging into one dimension member."""
    return cluster_spelling_variants(read_snapshot(spark, data_dir, PRODUCT.table))


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's numbered orders, with days between orders and running total spend."""
    return customers.build_order_history(read_snapshot(spark, data_dir, "clean_orders"))


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date = STANDARD_PERIOD.end
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each customer."""
    return customers.compute_rfm_scores(
        read_snapshot(spark, data_dir, "clean_orders"), as_of
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-order month."""
    return customers.compute_cohort_retention(
        read_snapshot(spark, data_dir, "clean_orders")
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers at four grains from sketches persisted per month and category."""
    sketches = customers.customer_sketches(read_snapshot(spark, data_dir, "order_mart"))
    stored_sketches = (
        Warehouse.sandbox(spark)
        .side_table("customer_sketches", sketches.schema)
        .overwrite(sketches)
    )
    return customers.estimate_distinct_customers(stored_sketches)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's statuses with their validity intervals."""
    return statuses.build_status_history(read_snapshot(spark, data_dir, "raw_orders"))
