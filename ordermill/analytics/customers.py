"""Customer behavior analytics. Rows without a customer id are excluded, and ids are matched exactly."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    months_between,
)

from ordermill.functions.dates import month_of
from ordermill.functions.numbers import sum_money
from ordermill.functions.text import has_text
from ordermill.operators.frames import explode_records
from ordermill.operators.ordered import RangePartitionedGroups
from ordermill.operators.ranking import exact_quantiles
from ordermill.schemas import MONEY_SUM
from ordermill.scratch import materialize

_GRAINS = ("month_category", "month", "category", "all")


def build_order_history(orders: DataFrame) -> DataFrame:
    """Number each customer's orders and add the days since the previous order and the running total spend."""
    order_totals = (
        orders.where(
            has_text("customer_id") & isnotnull("order_id") & isnotnull("order_date")
        )
        .groupBy("customer_id", "order_date", "order_id")
        .agg(sum_money().alias("amount"))
    )
    history = RangePartitionedGroups.of(
        order_totals, ["customer_id"], ["order_date", "order_id"]
    ).scan(
        totals={"order_index": lit(1), "running_amount": "amount"},
        previous={"previous_date": "order_date"},
    )
    return history.rows.select(
        *order_totals.columns,
        "order_index",
        datediff("order_date", "previous_date").alias("days_since_previous"),
        col("running_amount").cast(MONEY_SUM),
    )


def compute_rfm_metrics(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency in days, order count and total spend from orders up to ``as_of``."""
    return (
        orders.where(has_text("customer_id") & (col("order_date") <= as_of))
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
            count("*").alias("frequency"),
            sum_money().alias("monetary"),
        )
    )


def compute_rfm_scores(orders: DataFrame, as_of: date, num_bins: int = 5) -> DataFrame:
    """Assign RFM scores from 1 to ``num_bins`` based on the fraction of customers who rank strictly lower.

    That fraction is at least q if and only if the customer exceeds the q-quantile, so a few exact cutoffs
    per metric replace three global rankings. Ties get the same score.
    """
    customers = materialize(compute_rfm_metrics(orders, as_of))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    unpivoted = customers.select(
        explode_records(
            {"score": lit(name), "merit": metric.cast(MONEY_SUM)}
            for name, metric in metrics.items()
        )
    )
    quantiles = {f"step_{i}": Fraction(i, num_bins) for i in range(1, num_bins)}
    scores = dict.fromkeys(metrics, lit(1))
    for cutoffs in exact_quantiles(unpivoted, ["score"], "merit", quantiles).collect():
        scores[cutoffs.score] += sum(
            (metrics[cutoffs.score] > cutoffs[label]).cast("int") for label in quantiles
        )
    return customers.withColumns(scores)


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute active customers, retention rate and revenue by first-order month and months since then.

    Each window partition (a customer or a cohort) has at most one row per month, which bounds its size.
    """
    monthly_activity = (
        orders.where(has_text("customer_id") & isnotnull("order_date"))
        .groupBy("customer_id", month_of().alias("order_month"))
        .agg(F.sum("total_amount").alias("spend"))
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = months_between("order_month", "cohort_month").cast("int")
    cohorts = monthly_activity.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(count("*").alias("active_customers"), sum_money("spend").alias("revenue"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    retention = (col("active_customers") / cohort_size).alias("retention")
    return cohorts.select(
        "cohort_month", "months_since", "active_customers", retention, "revenue"
    )


def customer_sketches(mart: DataFrame, precision: int = 14) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of customer ids for each month and category.

    The default precision uses at most 16 KB per sketch and has a standard error of 0.8%.
    """
    return (
        mart.where(has_text("customer_id") & isnotnull("order_date"))
        .groupBy(month_of().alias("order_month"), "product_category")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("customer_id", precision).alias("sketch"),
        )
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers by month and category, by month, by category and overall."""
    estimates = sketches.cube("order_month", "product_category").agg(
        get(lit(list(_GRAINS)), grouping_id().cast("int")).alias("grain"),
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
    )
    return estimates.select(
        "grain", "order_month", "product_category", "row_count", "customers"
    )
