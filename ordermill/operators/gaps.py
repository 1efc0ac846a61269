"""Gap detection in integer sequences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    col,
    expr,
    getbit,
    inline,
    lit,
    sequence,
    transform,
    try_add,
    try_subtract,
)

from ordermill.operators.ordered import RangePartitionedGroups


def find_missing_ranges(df: DataFrame, column: str) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for each range of missing integers between the column's min and max.

    Values are first packed into 64-bit bitmaps, one bit each. This deduplicates them before the shuffle
    and leaves up to 64 times fewer rows to sort.
    """
    bitmaps_df = (
        df.select(col(column).cast("long").alias("number"))
        .dropna()
        .groupBy(expr("number & ~63L").alias("base"))
        .agg(
            expr("bit_or(shiftleft(1L, int(number & 63)))").alias("bits"),
            F.max("number").alias("last"),
        )
    )
    lagged_df = (
        RangePartitionedGroups.of(bitmaps_df, [], ["base"])
        .scan(previous={"last_before": "last"})
        .rows
    )
    offsets = F.filter(
        sequence(lit(0), lit(63)), lambda offset: getbit("bits", offset) == 1
    )
    numbers = array_prepend(
        transform(offsets, lambda offset: col("base") + offset), col("last_before")
    )
    adjacent_pairs = arrays_zip(
        col("numbers").alias("lower"), F.slice("numbers", 2, 64).alias("higher")
    )
    return (
        lagged_df.select(numbers.alias("numbers"))
        .select(inline(adjacent_pairs))
        .select(
            try_add("lower", lit(1)).alias("gap_start"),
            try_subtract("higher", lit(1)).alias("gap_end"),
        )
        .where(col("gap_start") <= col("gap_end"))
    )
