"""Key-based merge operations on stored tables: insert missing rows and replace outdated ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordermill.operators.frames import collect_distinct_months
from ordermill.operators.keys import assign_ids_to_new_keys, build_range_predicate
from ordermill.operators.lookup import lookup
from ordermill.sources.table import CommitMetadata, Table


def insert_absent(table: Table, candidates_df: DataFrame, key: Sequence[str]) -> int:
    """Append the distinct candidates whose key is not in the table, assign them ids, and return their count.

    The table is created if it doesn't exist. Existing rows are never modified.
    """
    table.create()
    new_rows_df = assign_ids_to_new_keys(candidates_df, table.read(), key)
    if inserted_count := new_rows_df.count():
        table.append(new_rows_df)
    return inserted_count


def read_stored_orders(table: Table, incoming_df: DataFrame) -> DataFrame:
    """Return the stored rows for the orders in ``incoming_df``, which must be unique by ``order_id``."""
    candidates_df = table.read().where(build_range_predicate(incoming_df, "order_id"))
    return lookup(
        candidates_df, incoming_df.select("order_id"), ["order_id"], "left_semi"
    )


def replace_orders(
    table: Table,
    outdated_df: DataFrame,
    new_rows_df: DataFrame,
    metadata: CommitMetadata | None = None,
) -> None:
    """Delete the outdated orders and insert ``new_rows_df`` in a single commit.

    ``outdated_df`` holds the ids and dates of the stored rows to delete. Only their month partitions are
    rewritten; new rows for other months are appended.
    """
    months = collect_distinct_months(outdated_df, table.date_column)
    retained_df = lookup(
        table.read(months),
        outdated_df.select("order_id").distinct(),
        ["order_id"],
        "left_anti",
    )
    table.replace_months(
        months,
        retained_df.unionByName(new_rows_df.select(*table.schema.names)),
        metadata,
    )
