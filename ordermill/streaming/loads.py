"""Streaming loads for the clean table, the mart and the order status table.

Messages may arrive arbitrarily late, so a watermark could never evict per-order state. State is kept in keyed
tables instead: each micro-batch is reduced to one row per order, and only folders that may contain those orders
are read.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from ordermill.operators import star
from ordermill.operators.cleanse import (
    PERIOD_RULES,
    CleanseRules,
    rejection_reason,
    get_valid_orders,
)
from ordermill.operators.lookup import lookup
from ordermill.operators.ranking import deduplicate_keep_first
from ordermill.plans.dimensions import extend_dimensions
from ordermill.schemas import LONG, ORDER_COLUMNS, RAW_ORDERS, TEXT, TIMESTAMP, schema
from ordermill.scratch import materialize
from ordermill.sources.ledger import KeyedTable
from ordermill.sources.table import LoadTag, Table
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, for_each_batch

ORDER_STATUS_SCHEMA = schema(
    order_id=LONG,
    messages=LONG,
    first_status=TEXT,
    current_status=TEXT,
    last_seq=LONG,
    updated_at=TIMESTAMP,
)

_POSITIONS_SCHEMA = schema(order_id=LONG, digest=LONG, ingest_seq=LONG)
_KEY_COLUMNS = ["order_id"]
_MIN_INGEST_SEQ = -(2**63)


def invalid_rows_table(warehouse: Warehouse) -> Table:
    return warehouse.side_table("invalid_rows", schema(RAW_ORDERS, reason=TEXT))


def order_status_table(warehouse: Warehouse) -> KeyedTable:
    """Return the order status table. Batches append partial aggregates, which ``read`` merges into one row per order."""
    return KeyedTable(
        warehouse.side_table(
            "order_statuses", schema(ORDER_STATUS_SCHEMA, first_seq=LONG)
        ),
        fold=_aggregate_statuses,
    )


def _get_earliest_positions(messages: DataFrame) -> DataFrame:
    return messages.groupBy(*_KEY_COLUMNS, "digest").agg(
        F.min("ingest_seq").alias("ingest_seq")
    )


def _resolve_duplicate_orders(
    incoming_df: DataFrame, existing_df: DataFrame, positions_table: KeyedTable
) -> tuple[DataFrame, DataFrame]:
    """Return the existing rows superseded by an incoming row with a lower ``ingest_seq``, and the rows to upsert."""
    positions_df = _get_earliest_positions(
        positions_table.rows_of(existing_df.select(*_KEY_COLUMNS).distinct()).drop(
            "folder"
        )
    )
    stored_seq = F.min(coalesce("ingest_seq", lit(_MIN_INGEST_SEQ))).alias("stored_seq")
    stored_seq_df = materialize(
        lookup(existing_df, positions_df, [*_KEY_COLUMNS, "digest"])
        .groupBy(*_KEY_COLUMNS)
        .agg(stored_seq)
    )
    is_earlier = col("ingest_seq") < col("stored_seq")
    upserts_df = incoming_df.join(stored_seq_df, _KEY_COLUMNS, "left").where(
        isnull("stored_seq") | is_earlier
    )
    return (
        lookup(
            existing_df,
            upserts_df.where(is_earlier).select(*_KEY_COLUMNS),
            _KEY_COLUMNS,
            "left_semi",
        ),
        upserts_df,
    )


def cleanse_batch(
    warehouse: Warehouse,
    raw: DataFrame,
    tag: LoadTag,
    rules: CleanseRules = PERIOD_RULES,
) -> None:
    """Quarantine the batch's invalid rows and upsert the valid ones, keeping the earliest message per order.

    The ``ingest_seq`` for each row hash is tracked in a separate table, so it survives rewrites of the clean
    table. Stored rows with no entry there came from a batch job and are treated as earlier than any message.
    An upsert only rewrites a folder when a message supersedes one of its rows.
    """
    if warehouse.clean.has_loaded(tag):
        return
    clean_table = KeyedTable(warehouse.clean)
    quarantine_table = KeyedTable(invalid_rows_table(warehouse), "ingest_seq")
    positions_table = KeyedTable(
        warehouse.side_table("message_positions", _POSITIONS_SCHEMA),
        fold=_get_earliest_positions,
    )
    if not quarantine_table.table.has_loaded(tag):
        quarantine_table.append(
            raw.withColumn("reason", rejection_reason(rules)).where(
                isnotnull("reason")
            ),
            tag.note,
        )

    row_hash = xxhash64(*ORDER_COLUMNS).alias("digest")
    incoming_df = materialize(
        deduplicate_keep_first(
            get_valid_orders(raw, rules).select(*ORDER_COLUMNS, row_hash, "ingest_seq"),
            _KEY_COLUMNS,
        )
    )
    existing_df = materialize(
        clean_table.rows_of(incoming_df.select(*_KEY_COLUMNS))
        .select(*_KEY_COLUMNS, row_hash, "folder")
        .distinct()
    )
    # Run even when no existing rows match: the lookup computes statistics for the newest positions folder,
    # so later batches don't inherit a backlog.
    superseded_df, upserts_df = _resolve_duplicate_orders(
        incoming_df, existing_df, positions_table
    )
    if not positions_table.table.has_loaded(tag):
        positions_table.append(incoming_df, tag.note)
    clean_table.replace(superseded_df, upserts_df, tag.note)


def mart_batch(warehouse: Warehouse, orders: DataFrame, tag: LoadTag) -> None:
    """Insert the batch's new dimension members, then append its rows to the mart with their surrogate keys."""
    if not warehouse.mart.has_loaded(tag):
        extend_dimensions(warehouse, orders)
        KeyedTable(warehouse.mart).append(
            star.with_member_ids(orders, warehouse.read_dimensions()), tag.note
        )


def status_batch(
    warehouse: Warehouse,
    raw: DataFrame,
    tag: LoadTag,
    rules: CleanseRules = PERIOD_RULES,
) -> None:
    """Aggregate the batch's valid messages per order and append them to the status table, with no lookup needed."""
    statuses = order_status_table(warehouse)
    if statuses.table.has_loaded(tag):
        return
    messages = get_valid_orders(raw, rules).select(
        "order_id",
        lit(1).alias("messages"),
        col("status").alias("first_status"),
        col("status").alias("current_status"),
        col("ingest_seq").alias("last_seq"),
        col("received_at").alias("updated_at"),
        col("ingest_seq").alias("first_seq"),
    )
    statuses.append(_aggregate_statuses(messages), tag.note)


def _aggregate_statuses(statuses: DataFrame) -> DataFrame:
    return statuses.groupBy(*_KEY_COLUMNS).agg(
        F.sum("messages").alias("messages"),
        min_by("first_status", "first_seq").alias("first_status"),
        max_by("current_status", "last_seq").alias("current_status"),
        F.max("last_seq").alias("last_seq"),
        max_by("updated_at", "last_seq").alias("updated_at"),
        F.min("first_seq").alias("first_seq"),
    )


def stream_cleanse(
    warehouse: Warehouse,
    raw: DataFrame,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    rules: CleanseRules = PERIOD_RULES,
) -> StreamingQuery:
    """Stream each order's earliest valid row into the clean table, even if messages arrive out of order."""
    return for_each_batch(
        raw, partial(cleanse_batch, warehouse, rules=rules), checkpoint, trigger
    )


def stream_mart(
    warehouse: Warehouse,
    orders: DataFrame,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append a stream of clean orders to the mart, inserting new dimension members as needed."""
    return for_each_batch(orders, partial(mart_batch, warehouse), checkpoint, trigger)


def stream_statuses(
    warehouse: Warehouse,
    raw: DataFrame,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    rules: CleanseRules = PERIOD_RULES,
) -> StreamingQuery:
    """Maintain each order's first status, current status and message count from a stream of raw orders."""
    return for_each_batch(
        raw, partial(status_batch, warehouse, rules=rules), checkpoint, trigger
    )
