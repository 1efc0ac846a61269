"""Check physical plan properties that matter at scale but aren't visible in results on small datasets."""

from pathlib import Path

import pytest

from ordermill import Warehouse
from ordermill.analytics.queries import top_products
from ordermill.operators.cleanse import cleanse
from ordermill.operators.queries import month_filter, period_filter_date, star_lookup
from ordermill.period import STANDARD_PERIOD
from ordermill.quality import queries as quality
from ordermill.quality.checks import count_violations, build_standard_checks
from ordermill.sources.snapshot import read_snapshot
from tests.rows import FEBRUARY, make_mart_orders


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_cleanse_pushes_down_filters_and_shuffles_once_after_partial_deduplication(
    spark, data_dir, plan_of
):
    plan = plan_of(
        cleanse(read_snapshot(spark, data_dir, "raw_orders"), period=STANDARD_PERIOD)
    )
    pushed_filters, _, read_schema = plan.partition("PushedFilters")[2].partition(
        "ReadSchema"
    )
    assert (
        "GreaterThanOrEqual(order_date,2022-01-01)" in pushed_filters
        and "In(product_category" in pushed_filters
    )
    assert "total_amount" not in read_schema
    assert (
        plan.count("Exchange") == 1
        and "row_number(), 1, Partial" in plan
        and "Python" not in plan
    )


def test_reload_preview_hashes_string_columns_before_sort_or_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(quality.preview_period_reload(spark, data_dir))
    plan_lines = plan.splitlines()
    sort_inputs = [
        plan_lines[index + 1]
        for index, line in enumerate(plan_lines)
        if "- Sort [" in line
    ]
    assert all("Exchange" in line or "sha2(" in line for line in sort_inputs)
    assert plan.count("Exchange") == plan.count("FileScan") == plan.count("sha2(") == 2


def test_small_dimension_lookups_use_broadcast_joins(spark, data_dir, plan_of):
    plan = plan_of(star_lookup(spark, data_dir))
    assert plan.count("BroadcastHashJoin") == 5 and "SortMergeJoin" not in plan


def test_standard_checks_use_two_column_pruned_scans(spark, data_dir, plan_of):
    plan = plan_of(
        count_violations(
            read_snapshot(spark, data_dir, "order_mart"), build_standard_checks()
        )
    )
    assert plan.count("FileScan") == 2 and "ReadSchema: struct<order_id:bigint>" in plan


def test_top_products_applies_partial_window_group_limit_before_shuffle(
    spark, data_dir, plan_of
):
    assert "row_number(), 10, Partial" in plan_of(top_products(spark, data_dir))


def test_write_skips_shuffle_only_when_source_is_partitioned_by_month(spark, odd_dir):
    warehouse = Warehouse.sandbox(spark, odd_dir, ["order_mart"])
    replica = warehouse.table("mart_replica")
    assert replica.fed_from(warehouse.mart, [FEBRUARY.start]).regroups
    warehouse.mart.compact([FEBRUARY.start])
    assert not replica.fed_from(warehouse.mart, [FEBRUARY.start]).regroups


def test_read_period_prunes_month_partitions(spark, warehouse):
    warehouse.mart.overwrite(
        make_mart_orders(spark, {}, {"order_date": FEBRUARY.end}, {"order_date": None})
    )
    (input_file,) = warehouse.mart.read_period(FEBRUARY).inputFiles()
    assert "month=2023-02-01" in input_file
