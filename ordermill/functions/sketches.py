"""Helpers for merging sketches across many partitions."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, spark_partition_id

_PARTITIONS_PER_MERGE_GROUP = 256


def partition_merge_group() -> Column:
    """Return an extra grouping key for the first stage of a two-stage sketch merge.

    With a single stage, one task would receive a group's sketch from every input partition.
    """
    return floor(spark_partition_id() / _PARTITIONS_PER_MERGE_GROUP).alias("bundle")
