"""Forecast daily order counts per category with Poisson regression on calendar features."""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count_if,
    date_add,
    datediff,
    explode,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    sin,
    sqrt,
    when,
    zeroifnull,
)

from ordermill.scratch import materialize
from ordermill.vocabulary import CATEGORIES

_DAYS_PER_YEAR = 365.25

# Predictions are rescaled to match recent volume, with a pseudocount of orders to smooth the ratio towards 1.
_RECENT_DAYS = 28
_RECENT_SMOOTHING = 50

# A trading day needs at least this many days with orders in both the preceding and the following window.
_MIN_ACTIVE_DAYS = 3
_MEDIAN_WINDOW_DAYS = 28

# Outliers (promotions, outages) differ from the same-weekday median by a relative margin plus standard deviations.
_OUTLIER_RELATIVE_THRESHOLD = 0.25
_OUTLIER_DEVIATIONS = 3

# Prior scale of each effect on log volume. The linear (_TREND) and quadratic (_BEND) terms use time in years.
_CATEGORY = 3.0
_WEEKDAY = 0.3
_TREND = 0.2
_BEND = 0.05
_SEASON = 0.2


def forecast_orders(
    orders: DataFrame,
    last_known_day: date,
    horizon_days: int = 28,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Return ``forecast_rows`` per category and day after ``last_known_day``, trained on all history up to it.

    For comparison, ``actual_rows`` is the observed count and ``naive_rows`` repeats the last known week.
    Promotions, outages and non-trading periods don't reflect normal volume and are excluded from training, so
    a misdated early order doesn't add years of zeros. The orders are scanned once; all later steps work on
    one row per category and day.
    """
    key_cols = ["product_category", "day"]
    day = col("day")
    count = col("count")
    filtered_orders = orders.where(
        col("order_date") <= last_known_day + timedelta(days=horizon_days)
    )
    filtered_orders = filtered_orders.where(col("product_category").isin(*categories))
    daily_counts = materialize(
        filtered_orders.withColumn("day", datediff("order_date", lit(last_known_day)))
        .groupBy(key_cols)
        .count()
    )

    report_days = orders.sparkSession.range(
        -6, horizon_days + 1, numPartitions=1
    ).selectExpr("int(id) AS day")
    date_spine = (
        _remove_outlier_days(daily_counts)
        .withColumn("is_ordinary", lit(True))
        .join(report_days, "day", "full")
    )
    category_days = date_spine.withColumn(
        "product_category", explode(lit(list(categories)))
    )
    series = materialize(
        category_days.join(daily_counts, key_cols, "left").fillna(0, ["count"])
    )

    category_window = Window.partitionBy("product_category")
    is_recent = (day > -_RECENT_DAYS) & col("is_ordinary")
    recent_actual, recent_predicted = (
        zeroifnull(F.sum(when(is_recent, col(name))).over(category_window))
        + _RECENT_SMOOTHING
        for name in ("count", "prediction")
    )
    weekday_window = Window.partitionBy("product_category", _weekday())
    return (
        _fit_and_predict(series, categories)
        .select(
            "product_category",
            date_add(lit(last_known_day), day).alias("order_date"),
            count.alias("actual_rows"),
            F.max(when(day.between(-6, 0), count))
            .over(weekday_window)
            .alias("naive_rows"),
            (col("prediction") * recent_actual / recent_predicted).alias(
                "forecast_rows"
            ),
        )
        .where(col("order_date") > last_known_day)
    )


def _weekday() -> Column:
    return pmod("day", lit(7))


def _filter_trading_days(daily_totals: DataFrame) -> DataFrame:
    """Return historical days with enough active days (days with orders) before and after them.

    The most recent days have an incomplete following window, so they need only one active day on or before them.
    """
    offset, day = col("later"), col("day")
    day_offsets = daily_totals.select(
        "day",
        explode(sequence(lit(-_MEDIAN_WINDOW_DAYS), lit(_MEDIAN_WINDOW_DAYS))).alias(
            "later"
        ),
    )
    active_day_counts = day_offsets.groupBy((day + offset).alias("day")).agg(
        count_if(offset >= 0).alias("before"), count_if(offset <= 0).alias("after")
    )
    is_trading = when(day > -_MEDIAN_WINDOW_DAYS, col("before") > 0).otherwise(
        least("before", "after") >= _MIN_ACTIVE_DAYS
    )
    return active_day_counts.where((day <= 0) & is_trading).select("day")


def _remove_outlier_days(daily_counts: DataFrame) -> DataFrame:
    """Return the trading days whose total is within tolerance of the rolling median for the same weekday."""
    daily_totals = (
        daily_counts.where(col("day") <= 0)
        .groupBy("day")
        .agg(F.sum("count").alias("total"))
    )
    daily_totals = (
        _filter_trading_days(daily_totals)
        .join(daily_totals, "day", "left")
        .fillna(0, ["total"])
    )
    rolling_median = percentile("total", 0.5).over(
        Window.partitionBy(_weekday()).orderBy("day").rowsBetween(-2, 2)
    )
    tolerance = (
        _OUTLIER_RELATIVE_THRESHOLD * rolling_median
        + _OUTLIER_DEVIATIONS * sqrt(rolling_median + 1)
    )
    return (
        daily_totals.withColumn(
            "is_close", F.abs(col("total") - rolling_median) <= tolerance
        )
        .where("is_close")
        .select("day")
    )


def _fit_and_predict(series: DataFrame, categories: Sequence[str]) -> DataFrame:
    series = series.withColumn(
        "features", array_to_vector(array(*_calendar_features(categories)))
    )
    training_df = series.where("is_ordinary")
    if not (num_orders := training_df.agg(F.sum("count")).first()[0]):
        return series.withColumn("prediction", lit(0.0))
    estimator = GeneralizedLinearRegression(
        family="poisson", labelCol="count", regParam=1 / num_orders, tol=1e-3
    )
    return estimator.fit(training_df).transform(series)


def _calendar_features(categories: Sequence[str]) -> list[Column]:
    """Build category, weekday, trend and seasonality features, each multiplied by its prior scale.

    The scaling lets a single regularization parameter shrink any effect that a short history can't estimate.
    """
    years = col("day") / _DAYS_PER_YEAR
    return [
        *(
            _CATEGORY * (col("product_category") == name).cast("double")
            for name in categories[1:]
        ),
        *(_WEEKDAY * (_weekday() == weekday).cast("double") for weekday in range(7)),
        _TREND * years,
        _BEND * years * years,
        *(
            _SEASON * trig_fn(2 * math.pi * harmonic * years)
            for harmonic in (1, 2)
            for trig_fn in (sin, cos)
        ),
    ]
