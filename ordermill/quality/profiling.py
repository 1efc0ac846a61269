"""Data profiling for raw batches before cleansing."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    datediff,
    inline,
    isnotnull,
    last_day,
    length,
    lit,
    min_by,
    struct,
    trim,
    when,
)

from ordermill.functions.dates import is_iso_date_string, month_of
from ordermill.functions.draws import RandomSampler
from ordermill.functions.sketches import partition_merge_group
from ordermill.functions.text import has_text, find_closest_match, shape
from ordermill.operators.frames import create_dataframe
from ordermill.operators.lookup import equi_join, lookup
from ordermill.operators.ranking import quantile_of_histogram, top_n_per_group
from ordermill.schemas import ORDER_COLUMNS, TEXT, schema
from ordermill.vocabulary import CATEGORIES

FORMATTED_COLUMNS = ("order_id", "order_date", "quantity", "price", "total_amount")
KEY_COLUMNS = ("order_id", "customer_id", "product_name")

# For a frequent-items sketch tracking m values, the count error is less than this factor * row count / m.
_SKETCH_ERROR_FACTOR = 3.5


def profile_columns(
    raw: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Compute null, blank and exact distinct counts, min and max length, and the mode of each string column."""
    value, count = col("value"), col("count")
    frequencies = (
        raw.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    profiles = frequencies.groupBy("column_name").agg(
        F.sum(count).alias("row_count"),
        F.sum(when(value.isNull(), count)).alias("null_rows"),
        F.sum(when(trim(value) == "", count)).alias("blank_rows"),
        F.count(value).alias("distinct_values"),
        F.min(length(value)).alias("min_length"),
        F.max(length(value)).alias("max_length"),
        min_by(value, when(value.isNotNull(), struct(-count, value))).alias(
            "top_value"
        ),
        F.max(when(value.isNotNull(), count)).alias("top_rows"),
    )
    column_names = create_dataframe(
        raw.sparkSession, [[name] for name in columns], schema(column_name=TEXT)
    )
    count_columns = ["row_count", "null_rows", "blank_rows", "distinct_values"]
    return column_names.join(profiles, "column_name", "left").fillna(0, count_columns)


def profile_value_formats(
    raw: DataFrame, columns: Sequence[str] = FORMATTED_COLUMNS
) -> DataFrame:
    """Return the row count, an example and the first ``ingest_seq`` per column and format, such as ``9999-99-99``."""
    values = raw.unpivot(["ingest_seq"], list(columns), "column_name", "value").where(
        isnotnull("value")
    )
    # Most values repeat, so aggregating first avoids most of the pattern matching.
    counts = values.groupBy("column_name", "value").agg(
        F.count("*").alias("rows"), F.min("ingest_seq").alias("seq")
    )
    return counts.groupBy("column_name", shape("value").alias("shape")).agg(
        F.sum("rows").alias("row_count"),
        F.min("value").alias("example"),
        F.min("seq").alias("first_seq"),
    )


def find_frequent_values(
    raw: DataFrame,
    columns: Sequence[str] = KEY_COLUMNS,
    min_share: float = 0.003,
    max_error: float = 0.0005,
) -> DataFrame:
    """Find non-null values that occur in approximately ``min_share`` of rows or more.

    Runs in a single scan with constant memory and shuffles only sketches. The error in ``estimated_rows``
    is at most ``max_error`` times the row count.
    """
    sketch_size = math.ceil(_SKETCH_ERROR_FACTOR / max_error)
    max_items = math.ceil(1 / (min_share - max_error))
    partial_sketches = raw.groupBy(partition_merge_group()).agg(
        F.count("*").alias("row_count"),
        *(
            call_function("approx_top_k_accumulate", col(name), lit(sketch_size)).alias(
                name
            )
            for name in columns
        ),
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(sketch_size)
    )
    # Request one extra item because null can occupy a top-k slot.
    top_k = call_function("approx_top_k_estimate", merged_sketch, lit(max_items + 1))
    return (
        partial_sketches.unpivot("row_count", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("row_count").alias("row_count"), top_k.alias("top"))
        .select("row_count", "column_name", inline("top"))
        .where(isnotnull("item") & (col("count") >= min_share * col("row_count")))
        .select(
            "column_name",
            col("item").alias("hot_value"),
            col("count").alias("estimated_rows"),
        )
    )


def sample_by_month(raw: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Uniformly sample ``size`` rows per arrival month, adding the month's row count as ``group_rows``.

    Sampling reads only two narrow columns; full rows are then joined back for the sampled keys.
    """
    arrivals = raw.select("ingest_seq", month_of("received_at").alias("received_month"))
    random_order = [RandomSampler(seed).bits("sample"), "ingest_seq"]
    sampled = top_n_per_group(
        arrivals, ["received_month"], random_order, size, "place"
    ).drop("place")
    group_sizes = arrivals.groupBy("received_month").agg(
        F.count("*").alias("group_rows")
    )
    return lookup(
        raw,
        equi_join(sampled, group_sizes, ["received_month"], nulls_match=True),
        ["ingest_seq"],
        "inner",
    )


def compute_arrival_delays(raw: DataFrame) -> DataFrame:
    """Compute arrival delay statistics in days per order month, to help size the lookback window for reloads."""
    counts = (
        raw.where(is_iso_date_string("order_date"))
        .groupBy("order_date", col("received_at").cast("date"))
        .count()
    )
    ordered_on = col("order_date").try_cast("date")
    received_on = col("received_at")
    delays = counts.select(
        month_of(ordered_on).alias("order_month"),
        datediff(received_on, ordered_on).alias("delay"),
        (received_on > last_day(ordered_on)).alias("is_late"),
        "count",
    ).where(isnotnull("delay"))

    # The window functions process one row per (order date, received date) pair, regardless of order volume.
    month_window = Window.partitionBy("order_month")
    histogram = delays.withColumns(
        {
            "row_count": F.sum("count").over(month_window),
            "reached": F.sum("count").over(month_window.orderBy("delay")),
        }
    )
    return histogram.groupBy("order_month", "row_count").agg(
        F.sum(when(col("delay") < 0, col("count")).otherwise(0)).alias("early_rows"),
        F.sum(when(col("is_late"), col("count")).otherwise(0)).alias("late_rows"),
        quantile_of_histogram("delay", Fraction(1, 2)).alias("median_delay"),
        quantile_of_histogram("delay", Fraction(95, 100)).alias("p95_delay"),
        F.max("delay").alias("max_delay"),
    )


def find_category_typos(
    raw: DataFrame, categories: Sequence[str] = CATEGORIES, max_distance: int = 2
) -> DataFrame:
    """For each row with an unknown category, suggest the closest allowed one within ``max_distance`` edits, if any."""
    raw_category = col("product_category")
    unmatched = raw.where(has_text(raw_category) & ~raw_category.isin(*categories))
    return unmatched.withColumn(
        "nearest", find_closest_match(raw_category, categories, max_distance)
    ).select(
        "ingest_seq",
        raw_category,
        col("nearest.choice").alias("suggested_category"),
        "nearest.distance",
    )
