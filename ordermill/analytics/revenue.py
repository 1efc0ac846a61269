"""Revenue by month, category, region and day."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping_id,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lag,
    lit,
    when,
    year,
)

from ordermill.functions.dates import month_of
from ordermill.functions.numbers import from_cents, sum_money
from ordermill.functions.orders import is_cancelled
from ordermill.functions.sketches import partition_merge_group
from ordermill.functions.text import has_text
from ordermill.operators.lookup import lookup
from ordermill.period import Period
from ordermill.schemas import CATEGORY, MONEY_SUM, REGION

# 52 weeks, so that year-over-year comparisons use the same weekday.
_YOY_LAG_DAYS = 364


def build_revenue_cube(
    mart: DataFrame, categories: DataFrame, regions: DataFrame
) -> DataFrame:
    """Aggregate row count, units and revenue by month, category name and region name, with all subtotals.

    ``rolled_up`` is the grouping id bitmask: month = 4, category = 2, region = 1. The mart is pre-aggregated
    by dimension id, so the joins and the cube's 8x row expansion only process the aggregated rows.
    """
    aggregated = mart.groupBy(
        month_of().alias("order_month"), CATEGORY.id_column, REGION.id_column
    ).agg(
        count("*").alias("row_count"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"),
    )
    for dimension, dim_df, name_col in (
        (CATEGORY, categories, "category"),
        (REGION, regions, "region"),
    ):
        lookup_df = dim_df.withColumnsRenamed(
            {"id": dimension.id_column, "name": name_col}
        )
        aggregated = lookup(aggregated, lookup_df, [dimension.id_column])
    cube_cols = ["order_month", "category", "region"]
    cube = aggregated.cube(*cube_cols).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("row_count").alias("row_count"),
        coalesce(F.sum("units"), lit(0)).alias("units"),
        sum_money("revenue").alias("revenue"),
    )
    return cube.select("rolled_up", *cube_cols, "row_count", "units", "revenue")


def compute_daily_trend(mart: DataFrame, period: Period) -> DataFrame:
    """Compute revenue per region for every day of the period, with rolling 7-day, YTD and prior-year values.

    The windows run over one row per region and calendar day, with a one-year lookback so that they are complete.
    """
    extended_period = Period(period.start - timedelta(days=366), period.end)
    orders = mart.where(has_text("region"))
    date_spine = (
        orders.select("region")
        .distinct()
        .withColumn("order_date", explode(extended_period.days()))
    )
    daily = (
        orders.where(extended_period.contains())
        .groupBy("region", "order_date")
        .agg(sum_money().alias("revenue"))
    )
    region_window = Window.partitionBy("region").orderBy("order_date")
    ytd_window = Window.partitionBy("region", year("order_date")).orderBy("order_date")
    metrics = {
        "revenue_7d": F.sum("revenue")
        .over(region_window.rowsBetween(-6, 0))
        .cast(MONEY_SUM),
        "revenue_ytd": F.sum("revenue").over(ytd_window).cast(MONEY_SUM),
        "revenue_year_ago": lag("revenue", _YOY_LAG_DAYS).over(region_window),
    }
    series = date_spine.join(daily, ["region", "order_date"], "left").fillna(
        0, ["revenue"]
    )
    return series.withColumns(metrics).where(period.contains())


def compute_cancellation_rates(mart: DataFrame) -> DataFrame:
    """Compute the cancellation rate and lost order value by year, region and category.

    Lost value is price times quantity, because the total of a cancelled order may have been zeroed.
    """
    cancelled_count = count_if(is_cancelled())
    lost_value = F.sum(when(is_cancelled(), col("price") * col("quantity")))
    return (
        mart.dropna(subset=["order_date", "status"])
        .groupBy(year("order_date").alias("order_year"), "region", "product_category")
        .agg(
            count("*").alias("row_count"),
            cancelled_count.alias("cancelled_rows"),
            (cancelled_count / count("*")).alias("cancel_rate"),
            coalesce(lost_value, lit(0)).alias("lost_value"),
        )
    )


def estimate_amount_percentiles(mart: DataFrame, sketch_size: int = 8192) -> DataFrame:
    """Compute the exact min and max and approximate p50, p90 and p99 of order amounts per category and region.

    Each estimate is an actual value from the data. With the default KLL sketch size, the normalized
    rank error is below 0.05% with 99% confidence.
    """
    group_cols = ["product_category", "region"]
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    amount = col("total_amount")
    partial_aggs = (
        mart.where(amount.isNotNull())
        .groupBy(*group_cols, partition_merge_group())
        .agg(
            count("*").alias("rows"),
            F.min(amount).alias("lowest"),
            F.max(amount).alias("highest"),
            kll_sketch_agg_bigint((amount * 100).cast("long"), sketch_size).alias(
                "sketch"
            ),
        )
    )
    merged_sketch = kll_merge_agg_bigint("sketch", sketch_size)
    quantile_cents = kll_sketch_get_quantile_bigint(
        merged_sketch, lit(list(quantiles.values()))
    )
    return partial_aggs.groupBy(*group_cols).agg(
        F.sum("rows").alias("row_count"),
        F.min("lowest").alias("min_amount"),
        F.max("highest").alias("max_amount"),
        *(
            from_cents(quantile_cents[index]).alias(name)
            for index, name in enumerate(quantiles)
        ),
    )
