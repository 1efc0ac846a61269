"""Key operations that Parquet lacks: duplicate detection, key range pruning and surrogate key generation."""

import heapq
from collections.abc import Collection, Sequence
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, isnull, log1p, signum

from ordermill.functions.logic import any_of
from ordermill.operators.ordered import add_row_numbers

KeyRange = tuple[int, int] | tuple[None, None]
NULL_RANGE = (None, None)


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with their ``row_count``. Nulls compare as equal."""
    return (
        df.groupBy(*key).agg(count("*").alias("row_count")).where(col("row_count") > 1)
    )


def log_bucket(value: Column) -> Column:
    """Bucket values on a log scale in steps of under 2%, so all 64-bit integers fit in fewer than 6,000 buckets."""
    return floor(signum(value) * log1p(F.abs(value.cast("double"))) * 64)


def merge_ranges(ranges: Collection[KeyRange], most: int) -> list[KeyRange]:
    """Merge disjoint ranges into up to ``most``, split at the widest gaps, plus ``NULL_RANGE`` if present."""
    merged = [NULL_RANGE] if NULL_RANGE in ranges else []
    if ranges := sorted(key_range for key_range in ranges if key_range != NULL_RANGE):
        gaps = [(left[1], right[0]) for left, right in pairwise(ranges)]
        widest_gaps = heapq.nlargest(most - 1, gaps, key=lambda gap: gap[1] - gap[0])
        bounds = sorted([ranges[0][0], *chain(*widest_gaps), ranges[-1][1]])
        merged += zip(bounds[::2], bounds[1::2], strict=True)
    return merged


def compute_covering_ranges(
    df: DataFrame, column: str, most: int = 16
) -> list[KeyRange]:
    """Return a small set of inclusive ranges that cover every value of an integer column."""
    bucket_bounds = df.groupBy(log_bucket(col(column))).agg(
        F.min(column), F.max(column)
    )
    return merge_ranges([row[1:] for row in bucket_bounds.collect()], most)


def is_in_ranges(column: str, ranges: Collection[KeyRange]) -> Column:
    return any_of(
        isnull(column) if key_range == NULL_RANGE else col(column).between(*key_range)
        for key_range in ranges
    )


def build_range_predicate(df: DataFrame, column: str, most: int = 16) -> Column:
    """Build a predicate from a small set of ranges that cover every value of an integer column.

    Order numbers increase over time, so pushing it down to a stored table lets Parquet skip the row groups that
    a batch can't match. A single min/max range wouldn't: one placeholder id would widen it to the whole table.
    """
    return is_in_ranges(column, compute_covering_ranges(df, column, most))


def get_next_id(existing_df: DataFrame, id_column: str = "id") -> int:
    """Return the smallest positive id greater than every existing id."""
    max_id_row = (
        existing_df.select(id_column)
        .where(col(id_column) > 0)
        .orderBy(desc(id_column))
        .first()
    )
    return max_id_row[0] + 1 if max_id_row else 1


def assign_ids_to_new_keys(
    candidates_df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the candidates whose key is not in ``existing_df``, with consecutive new ids in key order.

    Both inputs are expected to be unique on the key, so the join is not skewed.
    """
    new_df = candidates_df.join(existing_df, list(key), "left_anti")
    return add_row_numbers(new_df, key, "id", start=get_next_id(existing_df)).select(
        "id", *candidates_df.columns
    )
