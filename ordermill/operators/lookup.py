"""Lookup joins against tables with one row per key, with support for large tables and skewed join keys."""

from collections.abc import Collection, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from ordermill.functions.logic import all_of
from ordermill.scratch import materialize

JoinType = Literal["left", "inner", "left_semi", "left_anti"]

BROADCAST_LIMIT_CONF_KEY = "spark.ordermill.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_SALT_COLUMN = "_salt"
_FIELD_BYTES = 16
_HOT_KEY_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 1000


class Lookup(NamedTuple):
    table: DataFrame
    on: Sequence[str]
    how: JoinType = "left"
    nulls_match: bool = False


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: JoinType = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``table`` on columns of the same name, preserving the column order of ``rows``.

    A table under Spark's auto-broadcast threshold is left to the optimizer. Any other is materialized and
    measured: it is broadcast if within the broadcast limit, and otherwise the hot keys of ``rows`` are salted.
    """
    return apply_lookups(rows, [Lookup(table, on, how, nulls_match)])


def apply_lookups(rows: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Apply lookups in order, sampling once to detect all hot keys. All join keys must be columns of ``rows``."""
    prepared = [_prepare_lookup_table(spec.table) for spec in lookups]
    hot_keys = _find_hot_keys(
        rows,
        {
            tuple(spec.on)
            for spec, (_, can_broadcast) in zip(lookups, prepared, strict=True)
            if not can_broadcast
        },
    )
    for (_, on, how, nulls_match), (table, can_broadcast) in zip(
        lookups, prepared, strict=True
    ):
        if can_broadcast:
            rows = equi_join(rows, table, on, how, nulls_match)
        else:
            rows, table = _salt_hot_keys(rows, table, on, hot_keys[tuple(on)])
            rows = equi_join(rows, table, [*on, _SALT_COLUMN], how, nulls_match).drop(
                _SALT_COLUMN
            )
    return rows


def equi_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: JoinType = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an equi-join, optionally null-safe, that preserves the column order of ``rows``."""
    right_aliases = {name: f"_their_{name}" for name in on}
    condition = all_of(
        (
            col(left_key).eqNullSafe(col(right_key))
            if nulls_match
            else col(left_key) == col(right_key)
        )
        for left_key, right_key in right_aliases.items()
    )
    return rows.join(table.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def is_broadcastable_by_stats(table: DataFrame) -> bool:
    """Return whether the plan's size estimate is within the auto-broadcast threshold. Does not trigger a job."""
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _prepare_lookup_table(table: DataFrame) -> tuple[DataFrame, bool]:
    """Return the table prepared for joining, and whether it is small enough to broadcast."""
    if is_broadcastable_by_stats(table):
        return table, True
    table = materialize(table)
    limit = int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_CONF_KEY, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    return (
        (broadcast(table), True)
        if _estimate_size_bytes(table) <= limit
        else (table, False)
    )


def _estimate_size_bytes(table: DataFrame) -> int:
    string_columns = [
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ]
    row_bytes = octet_length(concat_ws("", *string_columns)) + _FIELD_BYTES * len(
        table.columns
    )
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def _get_num_salt_buckets(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _hash_join_key(rows: DataFrame, on: Sequence[str]) -> Column:
    return xxhash64(*(col(name).try_cast(rows.schema[name].dataType) for name in on))


def _find_hot_keys(
    rows: DataFrame, join_keys: Collection[tuple[str, ...]]
) -> dict[tuple[str, ...], list[int]]:
    """Return the hashes of each join key's most frequent values. Sampling affects performance, not join results."""
    if not (join_keys := list(join_keys)):
        return {}
    hashes = posexplode(array(*(_hash_join_key(rows, on) for on in join_keys))).alias(
        "place", "hash"
    )
    frequencies = materialize(
        rows.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .select(hashes)
        .groupBy("place", "hash")
        .count()
    )
    # At most ``max_hot_keys`` values per join key can reach the frequency threshold, which bounds the collect.
    max_hot_keys = min(4 * _get_num_salt_buckets(rows), _MAX_HOT_KEYS)
    hot_rows = frequencies.where(
        col("count") * max_hot_keys * len(join_keys)
        >= frequencies.agg(F.sum("count")).scalar()
    ).collect()
    return {
        on: [row.hash for row in hot_rows if row.place == key_index]
        for key_index, on in enumerate(join_keys)
    }


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, on: Sequence[str], hot_hashes: list[int]
) -> tuple[DataFrame, DataFrame]:
    """Spread each hot key's rows across salt buckets and replicate its lookup row to every bucket.

    The salt comes from the input partition id, so it splits even identical rows and is stable across task retries.
    """
    num_buckets = _get_num_salt_buckets(rows)
    is_hot = _hash_join_key(rows, on).isin(hot_hashes)
    row_salt = when(is_hot, pmod(spark_partition_id(), lit(num_buckets))).otherwise(0)
    table_salts = sequence(lit(0), when(is_hot, num_buckets - 1).otherwise(0))
    return rows.withColumn(_SALT_COLUMN, row_salt), table.withColumn(
        _SALT_COLUMN, explode(table_salts)
    )
