"""Corpus table loading and column conventions shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

# Join key from results back to their source rows. doc_id alone is not enough because ids can be duplicated or null.
ROW_KEY = ("doc_id", "text_hash")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def row_key_columns() -> list[Column]:
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct alongside its key, to avoid name collisions with operator columns."""
    return documents.select(struct("*").alias("row"), *row_key_columns())


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
