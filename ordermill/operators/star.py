"""Star schema operators for dimension members, surrogate key lookups and the product-category bridge.

All comparisons are exact: names that differ in case or padding are distinct members.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when, zeroifnull
from pyspark.sql.types import StringType

from ordermill.functions.text import has_text
from ordermill.operators.frames import explode_records, union_all
from ordermill.operators.lookup import Lookup, apply_lookups
from ordermill.operators.ordered import add_row_numbers
from ordermill.schemas import (
    BRIDGE_KEY,
    CATEGORY,
    PRODUCT,
    QUANTITY,
    REGION,
    STATUS,
    Dimension,
)

DimensionFrames = Mapping[Dimension, DataFrame]

_MEMBER_COLUMN = "_member"


class NewMembers(NamedTuple):
    size: int
    rows: DataFrame


def get_distinct_combinations(orders: DataFrame) -> DataFrame:
    """Reduce ``orders`` to a much smaller DataFrame with the same members and product-category pairs."""
    groups = ([PRODUCT, CATEGORY], [QUANTITY, REGION, STATUS])
    return union_all(
        orders.select(*(dimension.column for dimension in group)).distinct()
        for group in groups
    )


def get_distinct_members(
    orders: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Return each distinct ``dimension`` and ``member`` (as a string) in ``orders``, excluding blanks."""
    values = explode_records(
        {
            "dimension": lit(dimension.column),
            "member": col(dimension.column).cast("string"),
        }
        for dimension in dimensions
    )
    return orders.select(values).where(has_text("member")).distinct()


def select_dimension_members(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Filter ``members`` to one dimension, renaming and casting the member column to match its schema."""
    member_field = dimension.schema[dimension.member_column]
    filtered = members.where(col("dimension") == dimension.column)
    return filtered.withColumn(
        member_field.name, col("member").try_cast(member_field.dataType)
    ).drop("dimension", "member")


def union_dimensions(dimensions: DimensionFrames) -> DataFrame:
    """Union the dimensions into one DataFrame of ``dimension``, ``member`` (as a string) and ``id``."""
    return union_all(
        df.select(
            lit(dimension.column).alias("dimension"),
            col(dimension.member_column).cast("string").alias("member"),
            "id",
        )
        for dimension, df in dimensions.items()
    )


def find_new_members(
    orders: DataFrame, dimensions: DimensionFrames
) -> dict[Dimension, NewMembers]:
    """Return the values in ``orders`` that are missing from each dimension, with new ids.

    Ids are consecutive, assigned in value order, and start above the dimension's existing ids. All
    dimensions share one scan, one join and one row numbering; each then offsets its range of row numbers.
    """
    existing = union_dimensions(dimensions)
    missing = get_distinct_members(orders, list(dimensions)).join(
        existing, ["dimension", "member"], "left_anti"
    )
    numeric_sort_key = when(
        col("dimension") == QUANTITY.column, col("member").try_cast("int")
    )
    numbered = add_row_numbers(
        missing.withColumn("by_value", numeric_sort_key),
        ["dimension", "by_value", "member"],
        "number",
    )
    id_ranges = (
        union_all([existing, numbered])
        .groupBy("dimension")
        .agg(
            count("number"),
            greatest(F.max("id"), lit(0)) + 1 - zeroifnull(F.min("number")),
        )
    )
    sizes_and_offsets = {
        name: (size, offset) for name, size, offset in id_ranges.collect()
    }

    def build_new_members(dimension: Dimension) -> NewMembers:
        size, offset = sizes_and_offsets.get(dimension.column, (0, 0))
        member_id = (col("number") + offset).alias("id")
        return NewMembers(
            size,
            select_dimension_members(numbered, dimension).select(
                member_id, dimension.member_column
            ),
        )

    return {dimension: build_new_members(dimension) for dimension in dimensions}


def with_member_id(
    orders: DataFrame, dimension: Dimension, members: DataFrame
) -> DataFrame:
    """Add each row's member id, or null if there is no match. Rows are never dropped or duplicated.

    If the dimension has a string key, a numeric column is cast to string for the join. Files don't
    enforce uniqueness, so duplicate members resolve to the lowest id.
    """
    return with_member_ids(orders, {dimension: members})


def with_member_ids(orders: DataFrame, dimensions: DimensionFrames) -> DataFrame:
    """Convert clean orders to mart rows by adding each dimension's id, as in :func:`with_member_id`."""
    join_keys, lookups = {}, []
    for dimension, members in dimensions.items():
        key = f"{_MEMBER_COLUMN}_{dimension.column}"
        value = col(dimension.column)
        has_string_key = isinstance(
            members.schema[dimension.member_column].dataType, StringType
        )
        join_keys[key] = value.cast("string") if has_string_key else value
        ids = members.groupBy(col(dimension.member_column).alias(key)).agg(
            F.min("id").alias(dimension.id_column)
        )
        lookups.append(Lookup(ids, [key]))
    return apply_lookups(orders.withColumns(join_keys), lookups).drop(*join_keys)


def repair_member_ids(mart: DataFrame, dimensions: DimensionFrames) -> DataFrame:
    """Recompute each mart row's dimension ids; ``changed_ids`` counts those that differ from the stored ones."""
    stored_id_columns = {
        dimension.id_column: f"_stored_{dimension.id_column}"
        for dimension in dimensions
    }
    changed_count = sum(
        (~col(new).eqNullSafe(col(old))).cast("int")
        for new, old in stored_id_columns.items()
    )
    repaired = with_member_ids(mart.withColumnsRenamed(stored_id_columns), dimensions)
    return repaired.select(*mart.columns, changed_count.alias("changed_ids"))


def get_bridge_pairs(
    orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the distinct (product id, category id) pairs for rows where both values are known members."""
    non_blank = orders.where(has_text(PRODUCT.column) & has_text(CATEGORY.column))
    pairs = non_blank.select(PRODUCT.column, CATEGORY.column).distinct()
    return (
        with_member_ids(pairs, {PRODUCT: products, CATEGORY: categories})
        .select(*BRIDGE_KEY)
        .dropna()
    )
