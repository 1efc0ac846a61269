"""Check how jobs affect stored tables across reruns, interruptions and failures."""

from collections import Counter
from datetime import date, datetime

import pytest

from ordermill import Warehouse, filesystem
from ordermill.operators.cleanse import CleanseRules, cleanse
from ordermill.operators.frames import create_dataframe
from ordermill.period import STANDARD_PERIOD, Period
from ordermill.plans import (
    cleansing,
    delivery,
    dimensions,
    erasure,
    landing,
    queries,
    refresh,
)
from ordermill.plans.jobs import JobFailed
from ordermill.quality.integrity import DECLARED_KEYS, audit_foreign_keys, audit_keys
from ordermill.schemas import RAW_ORDERS, SNAPSHOT_TABLES, WAREHOUSE_TABLES
from ordermill.sources.queries import land_raw
from ordermill.sources.snapshot import read_snapshot
from ordermill.sources.table import Table
from tests.comparison import to_multiset, to_tuples
from tests.plain_python import landed
from tests.rows import (
    FEBRUARY,
    JANUARY,
    MARCH,
    clean_orders,
    make_feed_orders,
    make_mart_orders,
    raw_orders,
)


@pytest.fixture
def odd_warehouse(spark, odd_dir):
    return Warehouse.sandbox(spark, odd_dir, list(SNAPSHOT_TABLES))


def get_row_counts(warehouse):
    return {name: warehouse.table(name).read().count() for name in WAREHOUSE_TABLES}


@pytest.mark.parametrize("query", [queries.stage_orders, land_raw])
def test_landing_stores_batch_values_as_strings(spark, any_dir, query):
    assert to_multiset(query(spark, any_dir)) == Counter(
        landed(to_tuples(read_snapshot(spark, any_dir, "order_feed")))
    )


def test_landing_rejects_oversized_values_and_fails_in_strict_mode(spark, warehouse):
    batch_df = make_feed_orders(
        spark, {"region": "😀" * 100}, {"region": "я" * 101}, {"price": 1e99}
    )
    assert landing.land_batch(warehouse, batch_df) == landing.LandingReport(
        landed=1, refused=2
    )
    with pytest.raises(JobFailed, match="(?s)land_batch failed.*over-long"):
        landing.land_batch(warehouse, batch_df, strict=True)
    assert to_tuples(warehouse.raw.read().select("ingest_seq")) == [(1,)]


def test_resent_orders_are_deduplicated_within_each_loaded_period(spark, warehouse):
    warehouse.raw.overwrite(
        raw_orders(spark, {"order_date": "2023-02-01"}, {"order_date": "2023-01-01"})
    )
    assert [
        cleansing.reload_clean_period(warehouse, period)
        for period in (JANUARY, FEBRUARY, JANUARY)
    ] == [1, 1, 1]
    assert warehouse.clean.read().count() == 2
    cleansing.reload_clean_period(warehouse, Period(JANUARY.start, FEBRUARY.end))
    assert to_tuples(warehouse.clean.read().select("order_date")) == [
        (date(2023, 2, 1),)
    ]


@pytest.mark.parametrize(
    "run",
    [
        cleansing.rebuild_clean,
        cleansing.merge_corrections,
        lambda warehouse, rules: cleansing.reload_clean_period(
            warehouse, JANUARY, rules
        ),
    ],
)
def test_failed_strict_cleanse_leaves_table_unchanged(spark, warehouse, run):
    warehouse.clean.overwrite(clean_orders(spark, {"order_id": 1}))
    warehouse.raw.overwrite(raw_orders(spark, {}, {"order_id": "ORDabc"}))
    with pytest.raises(JobFailed, match="cannot be converted"):
        run(warehouse, CleanseRules(strict=True))
    assert to_tuples(warehouse.clean.read().select("order_id")) == [(1,)]


def test_backfill_resumes_without_reprocessing_completed_months(spark, warehouse):
    quarter = Period(JANUARY.start, MARCH.end)
    warehouse.raw.overwrite(raw_orders(spark, {}, {"order_date": "2023-03-31"}))
    assert next(cleansing.backfill(warehouse, quarter, "first", months_per_step=1)) == {
        JANUARY.start: 1
    }
    january_files = warehouse.clean.read_period(JANUARY).inputFiles()
    assert list(cleansing.backfill(warehouse, quarter, "first")) == [
        {FEBRUARY.start: 0, MARCH.start: 1}
    ]
    assert list(cleansing.backfill(warehouse, quarter, "first")) == []
    assert warehouse.clean.read_period(JANUARY).inputFiles() == january_files


def test_reloads_only_months_with_valid_late_arriving_rows(spark, warehouse):
    late_row = {"received_at": datetime(2023, 4, 1)}
    warehouse.raw.overwrite(
        raw_orders(
            spark,
            late_row,
            {"order_date": "2023-02-01"},
            late_row | {"order_date": "2023-03-32"},
        )
    )
    assert cleansing.reload_late_months(
        warehouse, date(2023, 4, 1)
    ) == cleansing.LateReloadReport([JANUARY.start], 1)
    assert cleansing.reload_late_months(
        warehouse, date(2023, 4, 2)
    ) == cleansing.LateReloadReport([], 0)


def test_correction_that_changes_partition_removes_stale_rows(spark, warehouse):
    warehouse.clean.overwrite(
        clean_orders(
            spark, {}, {"order_date": None}, {"order_id": 8, "order_date": MARCH.end}
        )
    )
    warehouse.raw.overwrite(raw_orders(spark, {}, {"order_date": "2023-02-01"}))
    march_files = warehouse.clean.read_period(MARCH).inputFiles()
    for _ in range(2):
        assert to_tuples(cleansing.merge_corrections(warehouse)) == [(7, "replaced")]
        stored_df = warehouse.clean.read().select("order_id", "order_date")
        assert sorted(to_tuples(stored_df)) == [(7, FEBRUARY.start), (8, MARCH.end)]
    assert warehouse.clean.read_period(MARCH).inputFiles() == march_files


def test_new_dimension_members_do_not_change_existing_surrogate_keys(spark, warehouse):
    warehouse.clean.overwrite(
        clean_orders(spark, {"region": "Тверь"}, {"region": " ", "quantity": None})
    )
    assert set(dimensions.build_dimensions(warehouse).values()) == {1}
    warehouse.clean.append(
        clean_orders(spark, {"region": "Омск", "product_category": "Спорт"})
    )
    added_counts = dimensions.build_dimensions(warehouse)
    assert {name for name, count in added_counts.items() if count} == {
        "dim_region",
        "dim_product_category",
        "name_category",
    }
    assert sorted(to_tuples(warehouse.table("dim_region").read())) == [
        (1, "Тверь"),
        (2, "Омск"),
    ]
    assert sorted(to_tuples(warehouse.bridge.read())) == [(1, 1, 1), (2, 1, 2)]


def test_merge_variants_deduplicates_dimensions_and_remaps_mart_keys(odd_warehouse):
    original_rows = to_tuples(odd_warehouse.mart.read())
    survivors = {
        (row.dimension, row.id): row.survivor_id
        for row in dimensions.merge_variants(odd_warehouse).collect()
    }
    assert any(key[1] != survivor for key, survivor in survivors.items())
    assert to_multiset(odd_warehouse.mart.read()) == Counter(
        (
            *values,
            survivors.get(("region", region), region),
            survivors.get(("status", status), status),
        )
        for *values, region, status in original_rows
    )
    for name in ("region", "status"):
        stored_ids = {
            row.id for row in odd_warehouse.table(f"dim_{name}").read().collect()
        }
        assert stored_ids == {
            survivor for key, survivor in survivors.items() if key[0] == name
        }


def test_second_refresh_preserves_mart_rows_and_key_constraints(odd_warehouse):
    first_counts = refresh.refresh_warehouse(odd_warehouse, STANDARD_PERIOD)
    mart_rows = to_multiset(odd_warehouse.mart.read())
    second_counts = refresh.refresh_warehouse(odd_warehouse, STANDARD_PERIOD)
    assert to_multiset(odd_warehouse.mart.read()) == mart_rows
    assert (
        first_counts["name_category"] > 0
        and first_counts["clean_orders"] == first_counts["order_mart"] > 0
    )
    assert {name for name, count in second_counts.items() if count} == {
        "clean_orders",
        "order_mart",
        "dq_log",
    }
    assert (
        audit_keys(lambda name: odd_warehouse.table(name).read(), DECLARED_KEYS)
        .where("NOT holds")
        .isEmpty()
    )


def test_refresh_loads_dimension_members_from_undated_and_earlier_rows(
    spark, warehouse
):
    out_of_period_rows = [
        {"order_date": None, "region": "Омск"},
        {"order_date": date(2020, 5, 5), "product_category": "Спорт"},
    ]
    warehouse.clean.overwrite(clean_orders(spark, *out_of_period_rows))
    warehouse.raw.overwrite(raw_orders(spark, {}))
    assert refresh.refresh_warehouse(warehouse, JANUARY)["name_category"] == 2
    assert set(dimensions.build_dimensions(warehouse).values()) == {0}


def test_pipeline_resumes_after_each_stage_without_duplicate_loads(spark, warehouse):
    batch_df = make_feed_orders(
        spark, {}, {}, {"order_id": "ORD8", "region": "Омск"}, {"price": float("nan")}
    )
    stages_run = []
    for last_stage in ("land", "cleanse", "dimensions", "mart", "checks", None):
        for stage, _ in refresh.run_batch_pipeline(
            warehouse, batch_df, JANUARY, "first"
        ):
            stages_run.append(stage)
            if stage == last_stage:
                break
    assert set(Counter(stages_run).values()) == {2}
    expected = {
        "raw_orders": 4,
        "clean_orders": 2,
        "order_mart": 2,
        "dim_region": 2,
        "dq_log": 5,
    }
    assert get_row_counts(warehouse) == dict.fromkeys(WAREHOUSE_TABLES, 1) | expected
    assert (
        audit_foreign_keys(lambda name: warehouse.table(name).read())
        .where("orphan_rows > 0")
        .isEmpty()
    )


def test_resumed_initial_load_produces_expected_row_counts(spark, odd_dir):
    raw_rows = landed(to_tuples(read_snapshot(spark, odd_dir, "order_feed")))
    orders = cleanse(
        create_dataframe(spark, raw_rows, RAW_ORDERS), period=STANDARD_PERIOD
    ).collect()

    def count_distinct_non_blank(*columns):
        values = {tuple(str(order[column]) for column in columns) for order in orders}
        return sum(all(part.strip(" ") for part in value) for value in values)

    expected = {
        name: count_distinct_non_blank(name.removeprefix("dim_"))
        for name in WAREHOUSE_TABLES
        if name.startswith("dim_")
    }
    expected |= {
        "raw_orders": len(raw_rows),
        "clean_orders": len(orders),
        "order_mart": len(orders),
        "dq_log": 5,
    }
    expected["name_category"] = count_distinct_non_blank(
        "product_name", "product_category"
    )
    assert dict(to_tuples(queries.resume_first_build(spark, odd_dir))) == expected


def test_sync_updates_replica_and_skips_unchanged_months(odd_warehouse):
    replica = odd_warehouse.table("mart_replica")
    unchanged_months = [date(2023, 6, 1)]
    replica.compact()
    original_files = replica.read(unchanged_months).inputFiles()
    report_df = delivery.sync_replica(odd_warehouse.mart, replica)
    assert {row.sync_action for row in report_df.collect()} == {
        "keep",
        "drop",
        "replace",
    }
    assert to_multiset(replica.read()) == to_multiset(odd_warehouse.mart.read())
    assert replica.read(unchanged_months).inputFiles() == original_files
    assert {
        row.sync_action
        for row in delivery.sync_replica(odd_warehouse.mart, replica).collect()
    } == {"keep"}


def test_sync_detects_null_swapped_between_columns(spark, warehouse):
    warehouse.mart.overwrite(
        make_mart_orders(spark, {"region_id": 1, "status_id": None})
    )
    warehouse.table("mart_replica").overwrite(
        make_mart_orders(spark, {"region_id": None, "status_id": 1})
    )
    assert (
        delivery.sync_replica(warehouse.mart, warehouse.table("mart_replica"))
        .first()
        .sync_action
        == "replace"
    )


def test_months_failing_quality_checks_are_held_back_and_recorded(
    spark, warehouse, tmp_path
):
    output_dir = str(tmp_path / "published")
    incomplete_march_row = {"order_date": MARCH.end, "total_amount": None}
    warehouse.mart.overwrite(
        make_mart_orders(
            spark,
            {},
            {},
            {"order_date": FEBRUARY.end},
            incomplete_march_row,
            {"order_date": None},
        )
    )
    for rows_written in (1, 0):
        report = delivery.publish_checked_months(warehouse, output_dir)
        assert report == delivery.PublishReport(
            rows_written, [FEBRUARY.start], [JANUARY.start, MARCH.start]
        )
    assert to_tuples(
        delivery.read_published(spark, output_dir).select("order_date")
    ) == [(FEBRUARY.end,)]
    assert sorted(to_tuples(delivery.get_held_back_table(warehouse).read())) == [
        (JANUARY.start, "уникальность", 2, 1),
        (MARCH.start, "полнота", 1, 1),
    ]


def test_plain_parquet_read_returns_only_published_rows_after_republish_and_unpublish(
    spark, warehouse, tmp_path
):
    output_dir = str(tmp_path / "published")
    april_row = {"order_date": date(2023, 4, 1)}
    warehouse.mart.overwrite(
        make_mart_orders(
            spark, {}, {"order_date": FEBRUARY.end}, {"order_date": MARCH.end}
        )
    )
    delivery.publish_checked_months(warehouse, output_dir)
    march_files = spark.read.parquet(f"{output_dir}/month=2023-03-01").inputFiles()
    warehouse.mart.append(
        make_mart_orders(
            spark, {}, {"order_id": 8, "order_date": FEBRUARY.end}, april_row
        )
    )
    assert delivery.publish_checked_months(warehouse, output_dir).rows_written == 3
    assert to_multiset(spark.read.parquet(output_dir).drop("month")) == to_multiset(
        warehouse.mart.read().where(~JANUARY.contains())
    )
    assert to_multiset(
        spark.read.parquet(f"{output_dir}/month=2023-02-01")
    ) == to_multiset(warehouse.mart.read_period(FEBRUARY))
    assert (
        spark.read.parquet(f"{output_dir}/month=2023-03-01").inputFiles() == march_files
    )


def test_publish_interrupted_between_months_completes_on_retry(
    spark, warehouse, tmp_path, monkeypatch
):
    def fail_on_march_move(session, source, target, original_move=filesystem.move):
        if "new/month=2023-03" in source:
            raise OSError("stopped")
        original_move(session, source, target)

    output_dir = str(tmp_path / "published")
    warehouse.mart.overwrite(make_mart_orders(spark, {}, {"order_date": MARCH.end}))
    delivery.publish_checked_months(warehouse, output_dir)
    warehouse.mart.append(
        make_mart_orders(
            spark, {"order_id": 8}, {"order_id": 8, "order_date": MARCH.end}
        )
    )
    with monkeypatch.context() as patch, pytest.raises(JobFailed):
        patch.setattr(filesystem, "move", fail_on_march_move)
        delivery.publish_checked_months(warehouse, output_dir)
    assert to_multiset(delivery.read_published(spark, output_dir)) == to_multiset(
        warehouse.mart.read_period(JANUARY)
    )
    delivery.publish_checked_months(warehouse, output_dir)
    assert to_multiset(delivery.read_published(spark, output_dir)) == to_multiset(
        warehouse.mart.read()
    )


def test_interrupted_erasure_selects_same_customers_on_retry(
    spark, warehouse, monkeypatch
):
    def fail_on_mart_publish(table, manifest, original_publish=Table._publish):
        if table.path == warehouse.mart.path:
            raise OSError("stopped")
        original_publish(table, manifest)

    customer_ids = ["Gone", " gone ", "back", "undated", " ", None]
    old_rows = [{"customer_id": customer_id} for customer_id in customer_ids]
    march_row = {"customer_id": "\tgone", "order_date": MARCH.end}
    warehouse.raw.overwrite(
        raw_orders(
            spark,
            *old_rows,
            {"customer_id": "BACK", "received_at": datetime(2023, 2, 1)},
        )
    )
    warehouse.mart.overwrite(
        make_mart_orders(
            spark, *old_rows, {"customer_id": "undated", "order_date": None}, march_row
        )
    )
    (january_file,), march_files = (
        warehouse.mart.read_period(month).inputFiles() for month in (JANUARY, MARCH)
    )
    with monkeypatch.context() as patch, pytest.raises(JobFailed):
        patch.setattr(Table, "_publish", fail_on_mart_publish)
        erasure.erase_inactive_customers(warehouse, FEBRUARY.start)
    reports = [
        erasure.erase_inactive_customers(warehouse, FEBRUARY.start) for _ in range(2)
    ]
    assert [list(report.rows_changed.values()) for report in reports] == [
        [0, 0, 2, 0],
        [0, 0, 0, 0],
    ]
    for table, extra_ids in (
        (warehouse.raw, ["BACK"]),
        (warehouse.mart, ["undated", "\tgone"]),
    ):
        stored_ids = Counter(row.customer_id for row in table.read().collect())
        assert stored_ids == Counter(
            ["erased", "erased", *customer_ids[2:], *extra_ids]
        )
    assert any(directory in january_file for directory in reports[1].folders_to_expire)
    assert warehouse.mart.read_period(MARCH).inputFiles() == march_files


def test_revenue_summary_rewrites_only_changed_months(spark, warehouse):
    summary_table = delivery.get_revenue_summary_table(warehouse)
    warehouse.mart.overwrite(
        make_mart_orders(
            spark, {}, {"order_date": FEBRUARY.end}, {"order_date": MARCH.end}
        )
    )
    assert [delivery.refresh_revenue_summary(warehouse) for _ in range(2)] == [3, 0]
    march_files = summary_table.read([MARCH.start]).inputFiles()
    warehouse.mart.append(
        make_mart_orders(spark, {"product_name": None}, {"order_date": None})
    )
    warehouse.mart.replace_period(FEBRUARY, make_mart_orders(spark))
    assert delivery.refresh_revenue_summary(warehouse) == 2
    assert to_multiset(summary_table.read()) == to_multiset(
        delivery.monthly_product_revenue(warehouse.mart.read())
    )
    assert summary_table.read([MARCH.start]).inputFiles() == march_files
