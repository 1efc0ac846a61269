"""Check that approximate aggregations and samples stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from ordermill.analytics.queries import (
    approx_amount_percentiles,
    approx_distinct_customers,
)
from ordermill.analytics.revenue import estimate_amount_percentiles
from ordermill.functions.numbers import from_cents
from ordermill.quality.profiling import (
    KEY_COLUMNS,
    find_frequent_values,
    sample_by_month,
)
from ordermill.quality.queries import approx_hot_keys, audit_sample
from ordermill.sources.snapshot import read_snapshot
from tests.comparison import to_multiset, run_sql, to_tuples

EXACT_CUSTOMERS_SQL = """
SELECT ['month_category', 'month', 'category', 'all'][1 + grouping(month, product_category)], month, product_category,
    count(*), count(DISTINCT customer_id)
FROM (SELECT *, date_trunc('month', order_date)::DATE AS month FROM order_mart)
WHERE month IS NOT NULL AND trim(customer_id, ' ') <> '' GROUP BY CUBE (month, product_category)
"""


def test_approx_distinct_customers_is_within_five_percent(spark, any_dir):
    exact = {
        row[:4]: row[4] for row in to_tuples(run_sql(EXACT_CUSTOMERS_SQL, any_dir))
    }
    estimates = to_tuples(approx_distinct_customers(spark, any_dir))
    assert Counter(row[:4] for row in estimates) == Counter(exact.keys())
    for *group, customer_count in estimates:
        assert abs(customer_count - exact[tuple(group)]) <= max(
            2, 0.05 * exact[tuple(group)]
        )


def _assert_percentiles_within_rank_error(percentiles_df, mart_df):
    amounts_by_group = defaultdict(list)
    for row in mart_df.dropna(subset="total_amount").collect():
        amounts_by_group[row.product_category, row.region].append(row.total_amount)
    estimates = percentiles_df.collect()
    assert len(estimates) == len(amounts_by_group)
    for row in estimates:
        amounts = sorted(amounts_by_group[row.product_category, row.region])
        assert (row.row_count, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for q, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.002 * len(amounts) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * len(amounts) <= max_rank + tolerance
            )


def test_mart_percentiles_are_within_rank_error(spark, any_dir):
    mart_df = read_snapshot(spark, any_dir, "order_mart")
    _assert_percentiles_within_rank_error(
        approx_amount_percentiles(spark, any_dir), mart_df
    )


def test_percentiles_are_within_rank_error_beyond_sketch_capacity(spark):
    amount = from_cents(pmod(xxhash64("id"), col("id") + 1) - 500)
    mart_df = spark.range(100_000, numPartitions=300).withColumns(
        {
            "product_category": lit("Книги"),
            "region": lit("Омск"),
            "total_amount": amount,
        }
    )
    _assert_percentiles_within_rank_error(estimate_amount_percentiles(mart_df), mart_df)


def _assert_finds_heavy_hitters(result_df, source_df, columns):
    total = source_df.count()
    exact = Counter(
        (name, row[name])
        for row in source_df.collect()
        for name in columns
        if row[name] is not None
    )
    estimates = {(name, value): count for name, value, count in to_tuples(result_df)}
    assert {key for key, count in exact.items() if count >= 0.004 * total} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert (
            exact[key] >= 0.002 * total and abs(estimate - exact[key]) <= 0.001 * total
        )


def test_finds_hot_keys_in_landing_table(spark, any_dir):
    raw_df = read_snapshot(spark, any_dir, "raw_orders")
    _assert_finds_heavy_hitters(approx_hot_keys(spark, any_dir), raw_df, KEY_COLUMNS)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value = when(col("id") % 240 == 0, "горячий").when(
        col("id") % 3 > 0, col("id").cast("string")
    )
    df = spark.range(90_000, numPartitions=300).select(value.alias("value"))
    _assert_finds_heavy_hitters(find_frequent_values(df, ["value"]), df, ["value"])


def test_audit_sample_draws_up_to_twenty_rows_uniformly_per_month(spark, any_dir):
    rows_by_month = defaultdict(list)
    for row in sorted(to_tuples(read_snapshot(spark, any_dir, "raw_orders"))):
        rows_by_month[row[1] and row[1].date().replace(day=1)].append(row)
    sample = to_tuples(audit_sample(spark, any_dir))
    assert len(set(sample)) == len(sample)
    sampled_per_month = Counter(row[-2:] for row in sample)
    assert sampled_per_month == {
        (month, len(rows)): min(20, len(rows)) for month, rows in rows_by_month.items()
    }
    positions = [
        (rows_by_month[month].index(tuple(row)) + 0.5) / size
        for *row, month, size in sample
    ]
    assert abs(sum(positions) / len(positions) - 0.5) <= 1.5 / math.sqrt(len(positions))


def test_sample_depends_on_seed_but_not_on_partitioning(spark, odd_dir):
    raw_df = read_snapshot(spark, odd_dir, "raw_orders")
    sample = to_multiset(sample_by_month(raw_df, size=5, seed=1))
    assert (
        sample
        == to_multiset(sample_by_month(raw_df.repartition(7), size=5, seed=1))
        != to_multiset(sample_by_month(raw_df, size=5, seed=2))
    )
