"""Streaming metrics that are updated with each micro-batch.

Check counts and revenue depend on earlier rows of the same order. Each job keeps those in a state table
and applies only the batch's delta to its metrics. Metrics are written before state, so a batch
retried after a failure between the two writes still sees the previous state.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, window
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.dates import month_of
from ordermill.functions.numbers import sum_money
from ordermill.functions.orders import is_cancelled
from ordermill.operators.cleanse import (
    PERIOD_RULES,
    CleanseRules,
    rejection_reason,
    get_valid_orders,
)
from ordermill.operators.frames import collect_distinct_months, union_all
from ordermill.operators.lookup import equi_join
from ordermill.operators.ranking import keep_last
from ordermill.quality.checks import (
    ACCURACY,
    COMPLETENESS,
    CONSISTENCY,
    VALIDITY,
    build_standard_checks,
)
from ordermill.schemas import DATE, DOUBLE, LONG, MONEY, MONEY_SUM, TEXT, schema
from ordermill.scratch import materialize
from ordermill.sources.ledger import KeyedTable
from ordermill.sources.table import LoadTag, Table
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, for_each_batch

_ROW_CHECK_COLUMNS = {
    COMPLETENESS: "incomplete_rows",
    VALIDITY: "invalid_rows",
    ACCURACY: "inaccurate_rows",
    CONSISTENCY: "inconsistent_rows",
}
_COUNT_COLUMNS = ("row_count", "duplicate_ids", *_ROW_CHECK_COLUMNS.values())

CHECK_COUNTS_SCHEMA = schema(order_month=DATE, **dict.fromkeys(_COUNT_COLUMNS, LONG))
DAILY_REVENUE_SCHEMA = schema(
    order_date=DATE, product_category=TEXT, order_count=LONG, revenue=MONEY_SUM
)
REJECT_RATES_SCHEMA = schema(
    window_start=DATE, row_count=LONG, invalid_rows=LONG, invalid_share=DOUBLE
)

_ID_STATE_SCHEMA = schema(order_month=DATE, order_id=LONG, row_count=LONG)
_VERSION_STATE_SCHEMA = schema(
    order_id=LONG,
    ingest_seq=LONG,
    order_date=DATE,
    product_category=TEXT,
    total_amount=MONEY,
    status=TEXT,
)


def check_counts_table(warehouse: Warehouse) -> Table:
    return warehouse.side_table("monthly_check_counts", CHECK_COUNTS_SCHEMA)


def daily_revenue_table(warehouse: Warehouse) -> Table:
    return warehouse.side_table("daily_revenue", DAILY_REVENUE_SCHEMA)


def reject_rates_table(warehouse: Warehouse) -> Table:
    return warehouse.side_table("reject_rates", REJECT_RATES_SCHEMA)


def check_counts_batch(
    warehouse: Warehouse, mart_rows: DataFrame, tag: LoadTag
) -> None:
    """Add a batch of mart rows to the monthly check counts. A duplicate ID is counted once, on its second row."""
    key = ["order_month", "order_id"]
    counts_table = check_counts_table(warehouse)
    state = KeyedTable(
        warehouse.side_table("ids_by_month", _ID_STATE_SCHEMA, "order_month"),
        fold=lambda df: df.groupBy(*key).agg(F.sum("row_count").alias("row_count")),
    )
    if state.table.has_loaded(tag):
        return
    violation_counts = [
        count_if(check.violation).alias(_ROW_CHECK_COLUMNS[check.check_type])
        for check in build_standard_checks(*_ROW_CHECK_COLUMNS)
    ]
    dated_df = mart_rows.where(isnotnull("order_date")).withColumn(
        "order_month", month_of()
    )
    batch_counts = materialize(
        dated_df.groupBy(*key).agg(count("*").alias("row_count"), *violation_counts)
    )

    if not counts_table.has_loaded(tag):
        prior_state = state.rows_of(
            batch_counts.select(*key),
            collect_distinct_months(batch_counts, "order_month"),
        )
        prior_counts = state.fold(prior_state).withColumnRenamed("row_count", "seen")
        becomes_duplicate = (col("seen") < 2) & (col("seen") + col("row_count") >= 2)
        deltas = equi_join(batch_counts, prior_counts, key, nulls_match=True).fillna(
            0, ["seen"]
        )
        deltas = deltas.withColumn("duplicate_ids", becomes_duplicate.cast("long"))
        totals = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        counts_table.overwrite(
            union_all([counts_table.read(), deltas])
            .groupBy("order_month")
            .agg(*totals),
            tag.note,
        )
    state.append(batch_counts, tag.note)


def revenue_batch(
    warehouse: Warehouse,
    raw: DataFrame,
    tag: LoadTag,
    rules: CleanseRules = PERIOD_RULES,
) -> None:
    """Add each order's latest version to daily revenue and retract the version it supersedes."""
    key = ["order_id"]
    revenue_table = daily_revenue_table(warehouse)
    state = KeyedTable(
        warehouse.side_table("order_version_ledger", _VERSION_STATE_SCHEMA),
        fold=partial(keep_last, key=key),
    )
    if state.table.has_loaded(tag):
        return
    latest_df = materialize(
        keep_last(
            get_valid_orders(raw, rules).select(*_VERSION_STATE_SCHEMA.names), key
        )
    )

    if not revenue_table.has_loaded(tag):
        previous_df = state.fold(state.rows_of(latest_df.select(*key)).drop("folder"))
        current_df = state.fold(previous_df.unionByName(latest_df))
        revenue_df = (
            union_all(
                [
                    revenue_table.read(),
                    _compute_revenue_deltas(current_df, 1),
                    _compute_revenue_deltas(previous_df, -1),
                ]
            )
            .groupBy("order_date", "product_category")
            .agg(
                F.sum("order_count").alias("order_count"),
                sum_money("revenue").alias("revenue"),
            )
        )
        revenue_table.overwrite(revenue_df.where(col("order_count") > 0), tag.note)
    state.append(latest_df, tag.note)


def _compute_revenue_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
    return versions_df.where(~is_cancelled()).select(
        "order_date",
        "product_category",
        lit(sign).alias("order_count"),
        (col("total_amount") * sign).alias("revenue"),
    )


def reject_rates(
    raw: DataFrame, window_days: int = 7, rules: CleanseRules = PERIOD_RULES
) -> DataFrame:
    """Compute the invalid row rate over arrival-time windows that slide daily at midnight (batch or streaming)."""
    flagged_df = raw.select(
        "received_at", rejection_reason(rules).isNotNull().alias("is_invalid")
    )
    window_counts = flagged_df.groupBy(
        window("received_at", f"{window_days} days", "1 day")
    ).agg(count("*").alias("row_count"), count_if("is_invalid").alias("invalid_rows"))
    return window_counts.select(
        col("window.start").cast("date").alias("window_start"),
        "row_count",
        "invalid_rows",
        (col("invalid_rows") / col("row_count")).alias("invalid_share"),
    )


def stream_check_counts(
    warehouse: Warehouse,
    mart_rows: DataFrame,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a query that maintains monthly counts for the five data quality checks."""
    return for_each_batch(
        mart_rows, partial(check_counts_batch, warehouse), checkpoint, trigger
    )


def stream_revenue(
    warehouse: Warehouse,
    raw: DataFrame,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    rules: CleanseRules = PERIOD_RULES,
) -> StreamingQuery:
    """Start a query that maintains revenue by day and category, applying corrections and cancellations."""
    return for_each_batch(
        raw, partial(revenue_batch, warehouse, rules=rules), checkpoint, trigger
    )


def stream_reject_rates(
    warehouse: Warehouse,
    raw: DataFrame,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    rules: CleanseRules = PERIOD_RULES,
) -> StreamingQuery:
    """Start a query that maintains the reject rates.

    The aggregation state holds one row per calendar day, so no watermark is needed. Spark creates a state
    store per shuffle partition, though, so read ``raw`` in a session with few shuffle partitions.
    """
    table = reject_rates_table(warehouse)
    rates_df = reject_rates(raw, rules=rules)
    return for_each_batch(
        rates_df,
        lambda batch_df, _: table.overwrite(batch_df),
        checkpoint,
        trigger,
        "complete",
    )
