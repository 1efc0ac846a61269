"""Skew-tolerant row numbers, running totals and lag/lead values for groups of any size.

A window function sorts each group in one task, which fails when a single customer or placeholder id accounts
for much of the table. Here rows are range-partitioned by group and sort keys, so a large group spans many
partitions. Windows run within each partition, and boundary values are carried over from the other partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from ordermill.functions.logic import ColumnLike
from ordermill.operators.frames import alias_columns
from ordermill.operators.lookup import equi_join
from ordermill.scratch import materialize

_PARTITION_ID_COLUMN = "_slice"
_POSITION_COLUMN = "_position"
_GLOBAL_GROUP_COLUMN = "_only_group"


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers in ascending order, with one shuffle.

    The sorted partitions are materialized before they are counted, so the numbers are stable. Only
    one summary row per partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                _PARTITION_ID_COLUMN: spark_partition_id(),
                _POSITION_COLUMN: monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy(_PARTITION_ID_COLUMN)
        .agg(F.min(_POSITION_COLUMN), count("*"))
        .collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = start - first_position
        start += row_count
    row_number = col(_POSITION_COLUMN) + get(lit(offsets), col(_PARTITION_ID_COLUMN))
    return indexed_df.withColumn(name, row_number).drop(
        _PARTITION_ID_COLUMN, _POSITION_COLUMN
    )


@dataclass(frozen=True)
class RangePartitionedGroups:
    """Rows range-partitioned by group and sort keys into partitions of similar size."""

    sliced: DataFrame
    group_by: Sequence[str]
    order_by: Sequence[str]
    # The last group of each partition. Only that group can continue into the next, so one row per partition suffices.
    split_groups: DataFrame
    has_task_per_slice: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> Self:
        """Range-partition ``df``. The ``order_by`` key sorts ascending and must be unique within each group."""
        keys = [*group_by, *order_by]
        partitioned_df = df.repartitionByRange(*keys).withColumn(
            _PARTITION_ID_COLUMN, spark_partition_id()
        )
        if not group_by:
            partitioned_df = partitioned_df.withColumn(_GLOBAL_GROUP_COLUMN, lit(0))
            group_by = [_GLOBAL_GROUP_COLUMN]
        partitioned_df = materialize(partitioned_df)
        last_groups = (
            partitioned_df.groupBy(_PARTITION_ID_COLUMN)
            .agg(F.max(struct(*group_by)).alias("last"))
            .select("last.*")
        )
        return cls(partitioned_df, group_by, order_by, last_groups)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_PARTITION_ID_COLUMN, _GLOBAL_GROUP_COLUMN)

    def where(self, condition: Column) -> Self:
        """Filter rows without repartitioning."""
        return replace(self, sliced=self.sliced.where(condition))

    def scan(
        self,
        totals: Mapping[str, ColumnLike] | None = None,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
    ) -> Self:
        """Add window columns. Each argument maps output column names to their input columns.

        ``totals`` are running sums of non-null values through the current row. ``previous`` and
        ``following`` are lag and lead values, null at group boundaries.
        """
        segment_keys = [*self.group_by, _PARTITION_ID_COLUMN]
        sort_key = struct(*self.order_by)
        local_window = Window.partitionBy(*segment_keys).orderBy(*self.order_by)
        cross_partition_window = Window.partitionBy(*self.group_by).orderBy(
            _PARTITION_ID_COLUMN
        )

        segment_aggs = {}
        carry_columns = {}
        output_columns = {}
        for name, source in (totals or {}).items():
            carry_name = f"_carried_{name}"
            segment_aggs[carry_name] = F.sum(source)
            carry_columns[carry_name] = F.sum(carry_name).over(
                cross_partition_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            running_sum = F.sum(source).over(
                local_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            output_columns[name] = running_sum + coalesce(carry_name, lit(0))
        for sources, offset_fn, boundary_agg in (
            (previous, lag, max_by),
            (following, lead, min_by),
        ):
            for name, source in (sources or {}).items():
                carry_name = f"_carried_{name}"
                segment_aggs[carry_name] = boundary_agg(source, sort_key)
                carry_columns[carry_name] = offset_fn(carry_name).over(
                    cross_partition_window
                )
                is_boundary = (
                    offset_fn(_PARTITION_ID_COLUMN).over(local_window).isNull()
                )
                output_columns[name] = when(is_boundary, col(carry_name)).otherwise(
                    offset_fn(source).over(local_window)
                )

        # Both broadcast tables have at most two rows per partition.
        split_groups_df = equi_join(
            self.sliced, broadcast(self.split_groups), self.group_by, "left_semi", True
        )
        carry_df = (
            split_groups_df.groupBy(*segment_keys)
            .agg(*alias_columns(segment_aggs))
            .select(*segment_keys, *alias_columns(carry_columns))
        )
        joined_df = equi_join(
            self._one_task_per_slice(),
            broadcast(carry_df),
            segment_keys,
            nulls_match=True,
        )
        return replace(
            self,
            sliced=joined_df.withColumns(output_columns).drop(*carry_columns),
            has_task_per_slice=True,
        )

    def _one_task_per_slice(self) -> DataFrame:
        """Give each range partition its own task. A window's hash partitioning could colocate those of a hot group."""
        if self.has_task_per_slice:
            return self.sliced
        # Each partition was materialized as one file.
        num_partitions = max(
            len(self.sliced.inputFiles()),
            self.sliced.sparkSession.sparkContext.defaultParallelism,
        )
        return self.sliced.repartitionById(num_partitions, _PARTITION_ID_COLUMN)
