"""Top-N per group, ordered deduplication and exact quantiles."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from ordermill.functions.logic import ColumnLike
from ordermill.operators.frames import alias_columns
from ordermill.operators.lookup import lookup
from ordermill.operators.ordered import RangePartitionedGroups

_RANK_COLUMN = "_place"
_PARTITION_ID_COLUMN = "_part"


def top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[ColumnLike],
    order_by: Sequence[ColumnLike],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based row number in the column ``name``.

    Each partition keeps only its top ``limit`` rows per group before the final ranking, so a hot group is never
    fully sorted. Spark does this automatically up to ``windowGroupLimitThreshold``; above it, we do it explicitly.
    """
    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        partitioned_df = rows.withColumn(_PARTITION_ID_COLUMN, spark_partition_id())
        rows = _rank_and_limit(
            partitioned_df,
            [*group_by, _PARTITION_ID_COLUMN],
            order_by,
            limit,
            _RANK_COLUMN,
        ).drop(_PARTITION_ID_COLUMN, _RANK_COLUMN)
    return _rank_and_limit(rows, group_by, order_by, limit, name)


def _rank_and_limit(
    rows: DataFrame,
    group_by: Sequence[ColumnLike],
    order_by: Sequence[ColumnLike],
    limit: int,
    name: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn(name, row_number).where(col(name) <= limit)


def deduplicate_keep_first(
    rows: DataFrame, key: Sequence[ColumnLike], position: str = "ingest_seq"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``position``. ``dropDuplicates`` keeps an arbitrary row."""
    return top_n_per_group(rows, key, [position], 1, _RANK_COLUMN).drop(_RANK_COLUMN)


def keep_last(
    rows: DataFrame, key: Sequence[ColumnLike], position: str = "ingest_seq"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``position``."""
    return top_n_per_group(rows, key, [desc(position)], 1, _RANK_COLUMN).drop(
        _RANK_COLUMN
    )


def exact_quantiles(
    rows: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's non-null ``row_count`` n and, for each quantile q, the value at ascending rank ceil(q * n).

    Builds a histogram of the values first, then computes cumulative counts across range partitions.
    """
    histogram = (
        rows.where(col(value_col).isNotNull()).groupBy(*group_by, value_col).count()
    )
    partitioned = RangePartitionedGroups.of(histogram, group_by, [value_col])
    group_sizes = partitioned.rows.groupBy(*group_by).agg(
        F.sum("count").alias("row_count")
    )
    cumulative_df = lookup(
        partitioned.scan(totals={"reached": "count"}).rows,
        group_sizes,
        group_by,
        nulls_match=True,
    )
    quantile_aggs = {
        name: quantile_of_histogram(value_col, q) for name, q in quantiles.items()
    }
    return cumulative_df.groupBy(*group_by, "row_count").agg(
        *alias_columns(quantile_aggs)
    )


def quantile_of_histogram(value_col: str, q: Fraction) -> Column:
    """Aggregate to the lowest value with cumulative count ``reached`` >= q * ``row_count``, in exact arithmetic."""
    return F.min(
        when(
            col("reached") * q.denominator >= col("row_count") * q.numerator,
            col(value_col),
        )
    )
