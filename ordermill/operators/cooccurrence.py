"""Exact co-occurrence counts for item pairs, on skewed data where a few owners may hold most of the items.

Generating every pair of items bought by a shared account would be quadratic in the catalogue size, and
nearly all of those pairs would fall below the minimum support. Two lossless filters prune the candidates.

Baskets of *large* owners are never fully expanded. Each item has a bitmask with one bit per large owner,
so the bitwise AND of two masks gives a pair's large owners. A pair with only large owners is emitted once,
by the owner at which it reaches the minimum support, and only items that enough larger owners also hold
are considered.

The *small* owners of an item are hashed into one additional 64-bit word. Two such words give an upper bound
on a pair's small owners, and pairs that can't reach the minimum support are pruned. Based on Sandes et al.,
"Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations".
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ordermill.operators.frames import create_dataframe
from ordermill.operators.lookup import Lookup, lookup, apply_lookups
from ordermill.schemas import INT, schema
from ordermill.scratch import materialize

# One bit per owner in a 64-bit word, excluding the sign bit.
OWNERS_PER_WORD = 63

_ITEM_FIELDS = ("code", "large", "small", "collisions")


def find_frequent_pairs(
    rows: DataFrame,
    owner_col: str,
    item_col: str,
    min_owners: int,
    block_size: int = 256,
    max_words: int = 32,
) -> DataFrame:
    """Return item pairs with at least ``min_owners`` common owners: ``item_a`` < ``item_b``, ``owners``, ``lift``.

    The bitmask grows with the number of large owners, up to ``max_words``. Any that don't fit are treated as small.
    """
    holdings = materialize(
        rows.select(
            col(owner_col).alias("owner"), col(item_col).alias("item")
        ).distinct()
    )
    basket_sizes = materialize(holdings.groupBy("owner").agg(count("*").alias("size")))
    # A basket is large if generating its pairs costs more than adding one bit to every holding.
    num_large_owners = basket_sizes.where(
        col("size") >= math.sqrt(2 * holdings.count() / OWNERS_PER_WORD)
    ).count()
    word_indices = range(min(num_large_owners // OWNERS_PER_WORD + 1, max_words))
    holdings = lookup(
        holdings,
        _rank_owners_by_basket_size(basket_sizes, len(word_indices) * OWNERS_PER_WORD),
        ["owner"],
    )
    # Materialize immediately so that item codes stay stable across task retries.
    items = materialize(_build_item_bitmasks(holdings, min_owners, word_indices))

    is_small = isnull("rank")
    larger_owners_mask = [_lower_rank_mask(col("rank"), i) for i in word_indices]
    block_counts = basket_sizes.select(
        "owner", ceil(col("size") / block_size).alias("blocks")
    ).where("blocks > 1")
    encoded_df = apply_lookups(
        holdings,
        [
            Lookup(items.drop("owners"), ["item"], "inner"),
            Lookup(block_counts, ["owner"]),
        ],
    )
    item_mask = [col("large")[i] for i in word_indices]
    candidates_df = encoded_df.where(
        is_small | (_count_common_bits(item_mask, larger_owners_mask) >= min_owners - 1)
    )

    pair_mask = [col("a.large")[i].bitwiseAND(col("b.large")[i]) for i in word_indices]
    common_large_owners = sum(map(bit_count, pair_mask))
    max_small_owners = expr("bit_count(a.small & b.small)") + least(
        "a.collisions", "b.collisions"
    )
    reaches_min_owners = (
        _count_common_bits(pair_mask, larger_owners_mask) == min_owners - 1
    )
    pair_counts = (
        _basket_pairs(candidates_df.fillna(1, ["blocks"]))
        .where(
            when(
                is_small, common_large_owners + max_small_owners >= min_owners
            ).otherwise(reaches_min_owners)
        )
        .groupBy(
            least("a.code", "b.code").alias("code_a"),
            greatest("a.code", "b.code").alias("code_b"),
        )
        .agg((count_if(is_small) + F.max(common_large_owners)).alias("owners"))
    )
    return _with_items_and_lift(
        materialize(pair_counts.where(col("owners") >= min_owners)),
        items,
        basket_sizes.count(),
    )


def _count_common_bits(
    left_mask: Sequence[Column], right_mask: Sequence[Column]
) -> Column:
    return sum(
        bit_count(left.bitwiseAND(right))
        for left, right in zip(left_mask, right_mask, strict=True)
    )


def _rank_owners_by_basket_size(basket_sizes: DataFrame, limit: int) -> DataFrame:
    """Assign a zero-based ``rank`` to the top ``limit`` owners by descending basket size."""
    ranks = [
        (row.owner, rank)
        for rank, row in enumerate(
            basket_sizes.orderBy(desc("size"), "owner").take(limit)
        )
    ]
    return create_dataframe(
        basket_sizes.sparkSession,
        ranks,
        schema(basket_sizes.select("owner").schema, rank=INT),
    )


def _lower_rank_mask(rank: Column, word_index: int) -> Column:
    """Return one word of the bitmask of all large owners whose rank is less than ``rank``."""
    num_bits = least(
        greatest(rank - word_index * OWNERS_PER_WORD, lit(0)), lit(OWNERS_PER_WORD)
    )
    return bitwise_not(call_function("shiftleft", lit(-1).cast("long"), num_bits))


def _build_item_bitmasks(
    holdings: DataFrame, min_owners: int, word_indices: range
) -> DataFrame:
    """Return the frequent items with a compact ``code``, both bitmasks and the small-owner hash collision count."""
    rank, is_small = col("rank"), isnull("rank")
    owner_bits = (
        _lower_rank_mask(rank + 1, i) - _lower_rank_mask(rank, i) for i in word_indices
    )
    small_mask = bit_or(
        when(is_small, expr("shiftleft(1L, int(xxhash64(owner) & 63))")).otherwise(0)
    )
    items = holdings.groupBy("item").agg(
        count("*").alias("owners"),
        array(*map(bit_or, owner_bits)).alias("large"),
        small_mask.alias("small"),
        (count_if(is_small) - bit_count(small_mask)).alias("collisions"),
    )
    return items.where(col("owners") >= min_owners).withColumn(
        "code", monotonically_increasing_id()
    )


def _basket_pairs(holdings: DataFrame) -> DataFrame:
    """Generate each owner's candidate pairs ``a`` and ``b``, in one tile per pair of its ``blocks``.

    Tiles are repartitioned by tile key into a fixed number of partitions, so no task gets a whole large basket
    or all its pairs. Adaptive query execution would size the partitions on the data before it is exploded.
    """
    item_struct = struct(*_ITEM_FIELDS)
    block = col("block")
    partner_block = col("partner")
    partitioned_df = (
        holdings.withColumn("block", pmod(xxhash64("code"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {
                "row": least(block, partner_block),
                "column": greatest(block, partner_block),
            }
        )
        .repartition(
            int(holdings.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "owner",
            "row",
            "column",
        )
    )
    tiles = partitioned_df.groupBy("owner", "rank", "row", "column").agg(
        collect_list(when(block <= partner_block, item_struct)).alias("row_items"),
        collect_list(when(block >= partner_block, item_struct)).alias("column_items"),
    )
    return (
        tiles.select(
            "rank",
            (col("row") < col("column")).alias("apart"),
            "row_items",
            "column_items",
        )
        .withColumn("a", explode("row_items"))
        .withColumn("b", explode("column_items"))
        .where(col("apart") | (col("a.code") < col("b.code")))
        .select("rank", "a", "b")
    )


def _with_items_and_lift(
    pair_counts: DataFrame, items: DataFrame, total_owners: int
) -> DataFrame:
    def select_item_columns(side: str) -> DataFrame:
        return items.select(
            *(col(name).alias(f"{name}_{side}") for name in ("code", "item", "owners"))
        )

    pair_counts = apply_lookups(
        pair_counts,
        [Lookup(select_item_columns(side), [f"code_{side}"]) for side in "ab"],
    )
    support_product = col("owners_a").cast("double") * col("owners_b")
    return pair_counts.select(
        least("item_a", "item_b").alias("item_a"),
        greatest("item_a", "item_b").alias("item_b"),
        "owners",
        (col("owners").cast("double") * total_owners / support_product).alias("lift"),
    )
