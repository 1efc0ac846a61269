"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never
increases, and the number of iterations grows logarithmically rather than linearly with path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from ordermill.operators.frames import explode_records
from ordermill.operators.lookup import lookup
from ordermill.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node of its component. Roots themselves are omitted.

    ``edges`` must have the columns ``high`` and ``low``, with ``high > low``.
    """
    edges = materialize(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _find_min_neighbors(edges: DataFrame, name: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", name)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    with_min_neighbor = lookup(edges, _find_min_neighbors(edges, "low"), ["low"])
    return with_min_neighbor.select(
        "high", coalesce("lowest", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    with_min_neighbor = lookup(edges, _find_min_neighbors(edges, "high"), ["high"])
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return with_min_neighbor.select(
        node.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    endpoints = explode_records(
        {"node": col(endpoint), "is_high": lit(endpoint == "high")}
        for endpoint in ("high", "low")
    )
    nodes = (
        edges.select(endpoints)
        .groupBy("node")
        .agg(bool_or("is_high").alias("is_high"), count("*").alias("degree"))
    )
    return nodes.where(col("is_high") & (col("degree") > 1)).isEmpty()
