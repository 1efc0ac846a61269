"""Helpers for streaming files from a directory and applying each micro-batch to tables exactly once."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ordermill.scratch import short_lived_scratch
from ordermill.sources.table import LoadTag

# Keyword arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "5 minutes"}``.
Trigger = Mapping[str, Any]

AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_batch_bytes: int = 2**34
) -> DataFrame:
    """Read the Parquet files under ``path`` recursively as a stream.

    ``max_batch_bytes`` spreads a backlog over several batches, which bounds the number of directories each writes.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(path)


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, LoadTag], object],
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. Spark may retry the last batch on restart; the tag lets ``process_batch`` detect this."""
    spark = stream_df.sparkSession

    def process_tagged_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it changes exactly when batch IDs reset.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with short_lived_scratch(spark):
            process_batch(batch_df, LoadTag(f"stream:{query_id}", batch_id))

    writer = stream_df.writeStream.foreachBatch(process_tagged_batch).outputMode(
        output_mode
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
