"""Convert typed batches to the all-string landing schema, which preserves invalid values until cleansing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, octet_length
from pyspark.sql.types import DoubleType

from ordermill.functions.logic import any_of
from ordermill.functions.numbers import format_plain_decimal
from ordermill.operators.frames import explode_records
from ordermill.schemas import ORDER_COLUMNS
from ordermill.vocabulary import RAW_TEXT_WIDTH


def cast_to_string(batch_df: DataFrame) -> DataFrame:
    """Cast the order columns of any type to strings, without trimming or validating them."""
    string_columns = {
        name: (
            format_plain_decimal(name)
            if isinstance(batch_df.schema[name].dataType, DoubleType)
            else col(name).cast("string")
        )
        for name in ORDER_COLUMNS
    }
    # The generator blocks predicate pushdown, so the length check won't re-evaluate the casts.
    return batch_df.select(
        "ingest_seq", "received_at", explode_records([string_columns])
    )


def exceeds_max_length(max_length: int = RAW_TEXT_WIDTH) -> Column:
    """Return whether any order column is longer than ``max_length`` code points. The result is never null."""
    # The byte length is stored, so checking it first avoids counting code points for most values.
    is_too_long = any_of(
        (octet_length(name) > max_length) & (length(name) > max_length)
        for name in ORDER_COLUMNS
    )
    return coalesce(is_too_long, lit(False))
