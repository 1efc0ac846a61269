"""Replay stored rows through a streaming job to backfill its tables or test it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_date, when
from pyspark.sql.streaming import StreamingQuery

from ordermill import filesystem
from ordermill.scratch import new_scratch_path
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.runner import read_parquet_stream

StreamingJob = Callable[[Warehouse, DataFrame, str], StreamingQuery]

# A time bucket may come from only a few input files. Small row groups let all cores read it in parallel.
_ROW_GROUP_BYTES = 4 * 2**20


def replay(
    warehouse: Warehouse,
    job: StreamingJob,
    df: DataFrame,
    time_column: str,
    num_batches: int = 3,
) -> None:
    """Feed all rows to the job's input directory in consecutive time buckets, with null times in the first.

    After each bucket arrives, the job resumes from its checkpoint, processes the new files and stops.
    """
    spark = warehouse.spark
    work_dir = new_scratch_path(warehouse.spark, "replay")
    time_bucket = _assign_time_bucket(df, time_column, num_batches)
    writer = df.withColumn("delivery", time_bucket).write.option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    writer.parquet(f"{work_dir}/waiting", partitionBy="delivery")

    for name in filesystem.list_names(spark, f"{work_dir}/waiting"):
        filesystem.move(spark, f"{work_dir}/waiting/{name}", f"{work_dir}/inbox/{name}")
        job(
            warehouse,
            read_parquet_stream(spark, f"{work_dir}/inbox", df.schema),
            f"{work_dir}/checkpoint",
        ).awaitTermination()


def _assign_time_bucket(df: DataFrame, time_column: str, num_buckets: int) -> Column:
    day = unix_date(col(time_column).cast("date"))
    probabilities = [bucket / num_buckets for bucket in range(1, num_buckets)]
    boundaries = df.select(day.alias("day")).approxQuantile("day", probabilities, 0.01)
    return sum(
        (when(day > boundary, 1).otherwise(0) for boundary in boundaries), lit(0)
    )
