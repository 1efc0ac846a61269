"""Queries that train each model on a snapshot and apply it to held-out rows."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from ordermill.functions.orders import is_cancelled
from ordermill.functions.text import has_text
from ordermill.learning.cancellation import CancellationModel, compute_roc_auc
from ordermill.learning.categories import CategoryModel
from ordermill.learning.forecast import forecast_orders
from ordermill.learning.rules import suggest_rules
from ordermill.learning.segments import segment_customers
from ordermill.period import STANDARD_PERIOD
from ordermill.sources.snapshot import read_snapshot
from ordermill.vocabulary import CATEGORIES

logger = logging.getLogger(__name__)

# The first day of the classifiers' holdout set, and the last day of the forecast's training data.
HOLDOUT_START = date(2024, 7, 1)
FORECAST_ORIGIN = date(2024, 12, 31)


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = STANDARD_PERIOD.end
) -> DataFrame:
    """Assign each customer to one of five segments."""
    return segment_customers(read_snapshot(spark, data_dir, "clean_orders"), as_of)


def impute_category(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Predict a category for named raw orders that lack a valid one or are held out, and log holdout accuracy."""
    named_orders = read_snapshot(spark, data_dir, "raw_orders").where(
        has_text("product_name")
    )
    is_before_holdout = col("received_at") < lit(holdout_start).cast("timestamp_ntz")
    is_training = coalesce(
        is_before_holdout & col("product_category").isin(*CATEGORIES), lit(False)
    )
    model = CategoryModel.fit(named_orders.where(is_training))
    predictions = model.predict(
        named_orders.where(~is_training).select(
            "ingest_seq", "product_name", "product_category"
        )
    )
    logger.info(
        "accuracy on the labelled rows held out: %s", model.accuracy(predictions)
    )
    return predictions


def cancellation_risk(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Train on orders before ``holdout_start``, score the cancellation risk of later ones and log the ROC AUC."""
    orders = read_snapshot(spark, data_dir, "clean_orders").where(isnotnull("status"))
    is_training = col("order_date") < holdout_start
    risk = CancellationModel.fit(orders.where(is_training)).risk().alias("risk")
    predictions = orders.where(~is_training).select(
        "order_id", "order_date", is_cancelled().alias("cancelled"), risk
    )
    logger.info(
        "area under the ROC curve on the later orders: %s", compute_roc_auc(predictions)
    )
    return predictions


def forecast_daily_orders(
    spark: SparkSession, data_dir: str, last_known_day: date = FORECAST_ORIGIN
) -> DataFrame:
    """Forecast daily order counts per category for the four weeks after ``last_known_day``."""
    return forecast_orders(
        read_snapshot(spark, data_dir, "clean_orders"), last_known_day
    )


def suggest_dq_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest data quality rules from the mart's history and evaluate them on the most recent months."""
    return suggest_rules(read_snapshot(spark, data_dir, "order_mart"))
