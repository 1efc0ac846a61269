"""Order status history (SCD Type 2), derived from resent order messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from ordermill.operators.cleanse import PERIOD_RULES, CleanseRules, get_valid_orders
from ordermill.operators.ordered import RangePartitionedGroups
from ordermill.scratch import materialize


def build_status_history(
    raw_orders: DataFrame, rules: CleanseRules = PERIOD_RULES
) -> DataFrame:
    """Collapse each order's consecutive valid messages with the same status into one row with a validity interval.

    Messages are ordered by ``ingest_seq``, because arrival timestamps are subject to clock skew.
    """
    messages = materialize(
        get_valid_orders(raw_orders, rules).select(
            "order_id", "ingest_seq", "received_at", "status"
        )
    )
    status_changes = (
        RangePartitionedGroups.of(messages, ["order_id"], ["ingest_seq"])
        .scan(previous={"status_before": "status"})
        .where(~col("status").eqNullSafe(col("status_before")))
        .scan(
            totals={"status_number": lit(1)},
            following={"valid_to": "received_at", "next_seq": "ingest_seq"},
        )
    )
    return status_changes.rows.select(
        "order_id",
        "status_number",
        "status",
        col("ingest_seq").alias("from_seq"),
        col("received_at").alias("valid_from"),
        "valid_to",
        isnull("next_seq").alias("is_current"),
    )
