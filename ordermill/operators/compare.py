"""Month-by-month comparison of two tables as multisets of rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    isnull,
    lit,
    shiftright,
    when,
    xxhash64,
)

from ordermill.functions.dates import month_of
from ordermill.functions.logic import any_of
from ordermill.functions.numbers import sum_money
from ordermill.operators.frames import collect_distinct_months

# Digests are summed in three chunks of this many bits, so that sums over trillions of rows don't overflow 64 bits.
_DIGEST_CHUNK_BITS = 21


def _union_with_source_flag(
    source: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return source.select(*columns, lit(True).alias("in_source")).unionByName(
        target.select(*columns, lit(False).alias("in_source"))
    )


def compare_by_month(
    source: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each side's row count and amount, and the target's missing and extra row counts, per ``order_month``.

    Rows are compared on all ``columns`` with null-safe equality. Counting both sides in one aggregation
    collapses duplicate rows before the shuffle, whereas a join would multiply them.
    """
    counts = (
        _union_with_source_flag(source, target, columns)
        .groupBy(*columns)
        .agg(
            count_if("in_source").alias("in_source"),
            count_if(~col("in_source")).alias("in_copy"),
        )
    )
    source_count = col("in_source")
    target_count = col("in_copy")
    return counts.groupBy(month_of().alias("order_month")).agg(
        F.sum(source_count).alias("source_rows"),
        F.sum(target_count).alias("copy_rows"),
        sum_money(source_count * col("total_amount")).alias("source_amount"),
        sum_money(target_count * col("total_amount")).alias("copy_amount"),
        F.sum(greatest(source_count - target_count, lit(0))).alias("missing_rows"),
        F.sum(greatest(target_count - source_count, lit(0))).alias("extra_rows"),
    )


def find_mismatched_months(
    source: DataFrame, target: DataFrame, columns: Sequence[str]
) -> list[date | None]:
    """Return the months in which the two tables differ, using checksums to avoid shuffling individual rows.

    Source row digests are added to their month's checksum and target row digests are subtracted, so matching
    months sum to zero regardless of row order. The probability of missing a difference is about 2^-63.
    """
    # xxhash64 skips nulls, so also hash a null flag for each column.
    digest = xxhash64(*columns, *(isnull(name) for name in columns))
    sign = when(col("in_source"), 1).otherwise(-1)
    digest_chunks = [
        shiftright("digest", index * _DIGEST_CHUNK_BITS).bitwiseAND(
            2**_DIGEST_CHUNK_BITS - 1
        )
        for index in range(3)
    ]
    monthly_diffs = (
        _union_with_source_flag(source, target, columns)
        .select(month_of().alias("order_month"), "in_source", digest.alias("digest"))
        .groupBy("order_month")
        .agg(
            any_of(
                F.sum(sign * value) != 0 for value in [lit(1), *digest_chunks]
            ).alias("differs")
        )
    )
    return collect_distinct_months(monthly_diffs.where("differs"), "order_month")
