"""Jobs that maintain the dimensions and the product-category bridge."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by

from ordermill.functions.dates import month_of
from ordermill.functions.text import normalize_text
from ordermill.operators import star
from ordermill.operators.frames import collect_distinct_months, explode_records
from ordermill.operators.lookup import Lookup, lookup, apply_lookups
from ordermill.plans.jobs import job
from ordermill.schemas import (
    BRIDGE_KEY,
    CATEGORY,
    DIMENSIONS,
    PRODUCT,
    REGION,
    STATUS,
    Dimension,
)
from ordermill.scratch import materialize
from ordermill.session import run_concurrently
from ordermill.sources.ledger import KeyedTable
from ordermill.sources.merging import insert_absent
from ordermill.sources.warehouse import Warehouse

# The bridge references products and categories, so their members can't be merged without updating it too.
MERGEABLE_DIMENSIONS = (REGION, STATUS)


@job
def extend_dimensions(
    warehouse: Warehouse,
    orders: DataFrame,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> dict[str, int]:
    """Insert the values in ``orders`` that are missing from each dimension, assigning them new ids.

    Missing dimension tables are created. A retry after an interruption inserts only the members that are
    still missing. Returns the number of new members per table.
    """
    new_members = star.find_new_members(orders, warehouse.read_dimensions(dimensions))

    def append_new_members(dimension: Dimension) -> None:
        table = warehouse.table(dimension.table)
        table.create()
        if new_members[dimension].size:
            KeyedTable(table, "id").append(new_members[dimension].rows)

    run_concurrently(warehouse.spark, append_new_members, dimensions)
    return {dimension.table: members.size for dimension, members in new_members.items()}


@job
def extend_bridge(warehouse: Warehouse, orders: DataFrame) -> int:
    """Insert the product-category pairs in ``orders`` that are missing from the bridge. Returns their count."""
    products, categories = warehouse.read_dimensions([PRODUCT, CATEGORY]).values()
    return insert_absent(
        warehouse.bridge,
        star.get_bridge_pairs(orders, products, categories),
        BRIDGE_KEY,
    )


@job
def build_dimensions(warehouse: Warehouse) -> dict[str, int]:
    """Extend all five dimensions, then the bridge, from the full clean table. Returns new row counts by table."""
    combinations = materialize(star.get_distinct_combinations(warehouse.clean.read()))
    return extend_dimensions(warehouse, combinations) | {
        "name_category": extend_bridge(warehouse, combinations)
    }


@job
def merge_variants(warehouse: Warehouse) -> DataFrame:
    """Deduplicate region and status members that differ only in case or padding, keeping the lowest id.

    Mart ids are remapped before any member is deleted, so an interruption leaves no orphaned foreign keys.
    Returns each original member with its surviving member and the number of mart rows remapped to it.
    """
    member_mapping = materialize(
        _with_canonical_members(warehouse.read_dimensions(MERGEABLE_DIMENSIONS))
    )
    duplicates = member_mapping.where(col("id") != col("survivor_id"))
    join_key = ["dimension", "id"]
    member_ids = explode_records(
        {"dimension": lit(dimension.column), "id": col(dimension.id_column)}
        for dimension in MERGEABLE_DIMENSIONS
    )
    reference_counts = (
        warehouse.mart.read()
        .select(month_of().alias("month"), member_ids)
        .groupBy("month", *join_key)
        .count()
    )
    remap_counts = materialize(reference_counts.join(duplicates, join_key, "left_semi"))

    if months := collect_distinct_months(remap_counts, "month"):
        warehouse.mart.replace_months(
            months, _remap_member_ids(warehouse.mart.read(months), duplicates)
        )
    for dimension in MERGEABLE_DIMENSIONS:
        canonical_members = _filter_by_dimension(member_mapping, dimension).where(
            col("id") == col("survivor_id")
        )
        warehouse.table(dimension.table).overwrite(canonical_members)

    remap_totals = remap_counts.groupBy(*join_key).agg(
        F.sum("count").alias("moved_rows")
    )
    return member_mapping.join(remap_totals, join_key, "left").fillna(0, ["moved_rows"])


def _with_canonical_members(dimensions: star.DimensionFrames) -> DataFrame:
    members = star.union_dimensions(dimensions).select(
        "dimension",
        "id",
        col("member").alias("name"),
        normalize_text("member").alias("variant_of"),
    )
    join_key = ["dimension", "variant_of"]
    canonical_members = members.groupBy(*join_key).agg(
        F.min("id").alias("survivor_id"), min_by("name", "id").alias("survivor_name")
    )
    return lookup(members, canonical_members, join_key).drop("variant_of")


def _remap_member_ids(mart: DataFrame, duplicates: DataFrame) -> DataFrame:
    lookups, remapped_ids = [], {}
    for dimension in MERGEABLE_DIMENSIONS:
        id_column = dimension.id_column
        new_id_column = f"new_{dimension.id_column}"
        lookups.append(
            Lookup(
                _filter_by_dimension(duplicates, dimension)
                .select("id", "survivor_id")
                .toDF(id_column, new_id_column),
                [id_column],
            )
        )
        remapped_ids[id_column] = coalesce(new_id_column, id_column)
    return apply_lookups(mart, lookups).withColumns(remapped_ids).select(*mart.columns)


def _filter_by_dimension(members: DataFrame, dimension: Dimension) -> DataFrame:
    return members.where(col("dimension") == dimension.column)
