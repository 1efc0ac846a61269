"""Aggregate-level anomaly detection: missing or duplicate loads, price outliers and distribution drift."""

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    col,
    count_if,
    dayofweek,
    explode,
    isnotnull,
    least,
    lit,
    when,
)

from ordermill.functions.dates import month_of
from ordermill.functions.text import has_text
from ordermill.operators.frames import explode_records
from ordermill.operators.lookup import lookup
from ordermill.operators.ranking import exact_quantiles
from ordermill.period import Period

DRIFT_COLUMNS = ("product_category", "product_name", "region", "status")


def detect_volume_anomalies(
    mart: DataFrame,
    period: Period,
    lookback_weeks: int = 4,
    low_ratio: float = 0.5,
    high_ratio: float = 1.5,
) -> DataFrame:
    """Compare each day's row count with the mean for that weekday over the previous ``lookback_weeks``.

    Days with no rows count as 0.
    """
    scan_period = Period(period.start - timedelta(weeks=lookback_weeks), period.end)
    date_spine = mart.sparkSession.range(1, numPartitions=1).select(
        explode(scan_period.days()).alias("order_date")
    )
    daily_counts = (
        mart.where(scan_period.contains())
        .groupBy("order_date")
        .agg(F.count("*").alias("row_count"))
    )
    window = (
        Window.partitionBy(dayofweek("order_date"))
        .orderBy("order_date")
        .rowsBetween(-lookback_weeks, -1)
    )
    row_count = col("row_count")
    baseline = col("baseline")
    verdict = when(row_count < low_ratio * baseline, "low").when(
        row_count > high_ratio * baseline, "high"
    )
    return (
        date_spine.join(daily_counts, "order_date", "left")
        .fillna(0, ["row_count"])
        .withColumn("baseline", avg(row_count).over(window))
        .withColumn("verdict", verdict.otherwise("normal"))
        .where(period.contains())
    )


def detect_price_outliers(
    orders: DataFrame, factor: int = 10, min_rows: int = 5
) -> DataFrame:
    """Return rows priced more than ``factor`` times above or below their product's exact median price."""
    price = col("price")
    median = col("median_price")
    priced_orders = orders.where((price > 0) & has_text("product_name")).select(
        "order_id", "order_date", "product_name", "price"
    )
    medians = exact_quantiles(
        priced_orders, ["product_name"], "price", {"median_price": Fraction(1, 2)}
    )
    eligible_medians = medians.where(col("row_count") >= min_rows).drop("row_count")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    flagged = lookup(
        priced_orders, eligible_medians, ["product_name"], "inner"
    ).withColumn("direction", direction)
    return flagged.where(isnotnull("direction"))


def compute_distribution_drift(
    orders: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compute the month-over-month total variation distance and counts of new and lost values per column."""
    dated_orders = orders.where(isnotnull("order_date")).withColumn(
        "order_month", month_of()
    )
    unpivoted = dated_orders.unpivot(
        ["order_month"], list(columns), "column_name", "value"
    )
    value_counts = _with_previous_month(
        unpivoted, ["column_name", "value"], "rows", "rows_before"
    )
    monthly_totals = _with_previous_month(
        dated_orders, [], "size", "size_before"
    ).where("size > 0 AND size_before > 0")
    share_diff = F.abs(
        col("rows") / col("size") - col("rows_before") / col("size_before")
    )
    # The totals have one row per calendar month, so they are safe to broadcast.
    return (
        value_counts.join(broadcast(monthly_totals), "order_month")
        .groupBy("column_name", "order_month")
        .agg(
            least(F.sum(share_diff) / 2, lit(1.0)).alias("drift"),
            count_if(col("rows_before") == 0).alias("new_values"),
            count_if(col("rows") == 0).alias("lost_values"),
        )
    )


def _with_previous_month(
    df: DataFrame, key: Sequence[str], current_col: str, previous_col: str
) -> DataFrame:
    """Count rows per key for each month and its previous month, wherever either count is nonzero."""
    month = col("order_month")
    count = col("count")
    zero = lit(0).cast("long")
    month_records = explode_records(
        [
            {"order_month": month, current_col: count, previous_col: zero},
            {
                "order_month": add_months(month, 1),
                current_col: zero,
                previous_col: count,
            },
        ]
    )
    counts = df.groupBy(*key, "order_month").count().select(*key, month_records)
    return counts.groupBy(*key, "order_month").agg(
        F.sum(current_col).alias(current_col), F.sum(previous_col).alias(previous_col)
    )
