"""Check that skew-resistant operators match plain joins and windows, and spread hot keys across partitions."""

import math
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from ordermill.operators.gaps import find_missing_ranges
from ordermill.operators.keys import build_range_predicate
from ordermill.operators.lookup import (
    BROADCAST_LIMIT_CONF_KEY,
    Lookup,
    lookup,
    apply_lookups,
)
from ordermill.operators.ordered import RangePartitionedGroups, add_row_numbers
from ordermill.operators.ranking import exact_quantiles, top_n_per_group
from tests.comparison import to_multiset, to_tuples
from tests.rows import make_df

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SALTED_JOIN_CONF = NO_AUTO_BROADCAST_CONF | {BROADCAST_LIMIT_CONF_KEY: "0"}


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows with a skewed key: 60% are 0 and 20% are null."""
    key = when(col("id") % 5 < 3, 0).when(col("id") % 5 == 3, col("id") % 40)
    value = when(col("id") % 7 > 0, pmod(xxhash64("id"), lit(500)))
    return spark.range(6000, numPartitions=16).select(
        "id", key.alias("key"), value.alias("value")
    )


@pytest.mark.parametrize(
    "settings",
    [{}, NO_AUTO_BROADCAST_CONF, SALTED_JOIN_CONF],
    ids=["small", "measured", "salted"],
)
@pytest.mark.parametrize(
    ("how", "nulls_match"),
    [
        ("left", False),
        ("left", True),
        ("inner", True),
        ("left_semi", False),
        ("left_anti", False),
    ],
)
def test_lookup_matches_plain_join(
    spark, skewed, configure, settings, how, nulls_match
):
    lookup_df = make_df(
        spark,
        [(0, "hot"), (3, "cold"), (None, "none"), (99, "unused")],
        "key long, label string",
    )
    renamed_df = lookup_df.withColumnRenamed("key", "other")
    expected = to_multiset(
        skewed.join(
            renamed_df, expr("key <=> other" if nulls_match else "key = other"), how
        ).drop("other")
    )
    configure(settings)
    assert to_multiset(lookup(skewed, lookup_df, ["key"], how, nulls_match)) == expected


def test_lookup_salts_hot_key_when_table_is_too_large_to_broadcast(
    spark, skewed, configure
):
    configure(SALTED_JOIN_CONF | {"spark.sql.shuffle.partitions": "16"})
    joined_df = lookup(
        skewed,
        spark.range(40).select(col("id").alias("key"), lit("x").alias("label")),
        ["key"],
    )
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
    assert max(size for _, size in to_tuples(partition_sizes_df)) < 6000 / 4


def test_chained_salted_lookups_sample_input_once(
    spark, skewed, configure, monkeypatch
):
    lookup_dfs = {
        name: spark.range(300).selectExpr(f"id AS {name}", f"-id AS about_{name}")
        for name in skewed.columns
    }
    lookups = [Lookup(df, [name]) for name, df in lookup_dfs.items()]
    expected = to_multiset(apply_lookups(skewed, lookups))
    sample_calls = []
    original_sample = type(skewed).sample
    configure(SALTED_JOIN_CONF)
    monkeypatch.setattr(
        type(skewed),
        "sample",
        lambda *args, **kwargs: sample_calls.append(1)
        or original_sample(*args, **kwargs),
    )
    assert (
        to_multiset(apply_lookups(skewed, lookups)) == expected
        and len(sample_calls) == 1
    )


def test_scan_matches_window_functions(skewed):
    df = skewed.withColumn("amount", zeroifnull("value"))
    window = Window.partitionBy("key").orderBy("id")
    expected_df = df.select(
        "*",
        F.sum("amount").over(window),
        lag("value").over(window),
        lead("value").over(window),
    )
    groups = RangePartitionedGroups.of(df, ["key"], ["id"])
    assert to_multiset(
        groups.scan({"total": "amount"}, {"before": "value"}, {"after": "value"}).rows
    ) == to_multiset(expected_df)
    assert groups.sliced.where("key = 0").select("_slice").distinct().count() > 2


def test_scan_handles_partitions_emptied_by_filter(skewed):
    predicate = (col("id") < 10) | (col("id") > 5990)
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.where(predicate).select(
        "*", count("*").over(window), lag("id").over(window)
    )
    groups = RangePartitionedGroups.of(skewed, ["key"], ["id"]).where(predicate)
    assert to_multiset(
        groups.scan({"place": lit(1)}, {"before": "id"}).rows
    ) == to_multiset(expected_df)


def test_row_numbers_are_consecutive_and_ordered(spark, skewed):
    assert (
        add_row_numbers(skewed, ["id"], "number", start=10)
        .where("number <> id + 10")
        .isEmpty()
    )
    assert add_row_numbers(spark.range(0), ["id"], "number").isEmpty()


def test_quantiles_are_exact(skewed):
    quantiles = {"low": Fraction(1, 100), "median": Fraction(1, 2), "top": Fraction(1)}
    values_by_key = {}
    for _, key, value in to_tuples(skewed.dropna(subset="value")):
        values_by_key.setdefault(key, []).append(value)
    expected = {
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in quantiles.values()
            ),
        )
        for key, values in values_by_key.items()
    }
    assert (
        set(to_tuples(exact_quantiles(skewed, ["key"], "value", quantiles))) == expected
    )


def test_top_n_is_unchanged_above_window_group_limit_threshold(skewed, configure):
    expected = to_multiset(
        top_n_per_group(skewed, ["key"], ["value", "id"], 50, "place")
    )
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "10"})
    assert (
        to_multiset(top_n_per_group(skewed, ["key"], ["value", "id"], 50, "place"))
        == expected
    )


def test_range_predicate_covers_all_values_and_excludes_widest_gaps(spark):
    values = [None, -(2**63), 0, 5, *range(10**9, 10**9 + 50, 7), 2**63 - 1]
    batch_df = make_df(spark, [(value,) for value in values], "n long")
    stored_df = make_df(
        spark, [(value,) for value in [*values, -1, 3, 1000, 10**12]], "n long"
    )
    assert {
        row.n
        for row in stored_df.where(
            build_range_predicate(batch_df, "n", most=4)
        ).collect()
    } == {*values, 3}
    assert stored_df.where(build_range_predicate(batch_df.limit(0), "n")).isEmpty()


def test_finds_gaps_at_bitmap_word_boundaries_and_type_limits(spark):
    numbers = [-(2**63), -65, -64, -1, 0, 0, 62, 64, None, *range(128, 320), 2**63 - 1]
    gaps_df = find_missing_ranges(
        make_df(spark, [(number,) for number in numbers], "n long"), "n"
    )
    assert sorted(to_tuples(gaps_df)) == [
        (1 - 2**63, -66),
        (-63, -2),
        (1, 61),
        (63, 63),
        (65, 127),
        (320, 2**63 - 2),
    ]
