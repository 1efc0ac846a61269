"""Helpers for creating and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.functions.dates import month_of


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid a round trip through Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that explodes each input row into one row per record, in a single scan."""
    return inline(array(*(struct(*alias_columns(record)) for record in records)))


def collect_distinct_months(
    df: DataFrame, column: str = "order_date"
) -> list[date | None]:
    """Return the sorted distinct months, with ``None`` for null dates. Months are few enough to collect safely."""
    months = [row[0] for row in df.select(month_of(column)).distinct().collect()]
    return sorted(months, key=lambda month: month or date.min)
