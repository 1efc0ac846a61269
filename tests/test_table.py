from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from ordermill import scratch
from ordermill.period import Period
from ordermill.plans.queries import ensure_tables
from ordermill.schemas import MART_COLUMNS, WAREHOUSE_TABLES
from ordermill.session import get_checkpoint_root
from ordermill.sources.snapshot import read_snapshot
from ordermill.sources.table import LoadTag, Table
from tests.comparison import to_multiset, to_tuples
from tests.rows import FEBRUARY, JANUARY, MARCH, make_mart_orders

ORDER_DATES = [
    *(
        date(2023, month, day)
        for month, day in [(1, 5), (1, 15), (2, 15), (3, 15), (3, 25), (4, 1)]
    ),
    None,
]


@pytest.fixture(params=["own files", "origin"])
def mart(request, spark, warehouse, tmp_path):
    """Return a mart table with orders 0 to 6, one for each entry in ORDER_DATES."""
    orders_df = make_mart_orders(
        spark,
        *(
            {"order_id": order_id, "order_date": day}
            for order_id, day in enumerate(ORDER_DATES)
        ),
    )
    if request.param == "origin":
        orders_df.write.parquet(str(tmp_path / "export"))
        warehouse.mart.create(origin=str(tmp_path / "export"))
    else:
        warehouse.mart.overwrite(orders_df)
    return warehouse.mart


def ids(df):
    return sorted(row.order_id for row in df.collect())


def test_replace_period_preserves_rows_outside_period(spark, mart):
    april_files = mart.read([date(2023, 4, 1)]).inputFiles()
    loaded_df = mart.replace_period(
        Period(date(2023, 1, 10), date(2023, 3, 20)),
        make_mart_orders(spark, {"order_id": 9}),
    )
    assert ids(loaded_df) == [9]
    assert ids(mart.read()) == [0, 4, 5, 6, 9]
    assert ids(mart.read([FEBRUARY.start, None])) == [6]
    assert mart.read([date(2023, 4, 1)]).inputFiles() == april_files


def test_replace_months_can_clear_partitions_including_null_month(spark, mart):
    mart.replace_months([MARCH.start, None], make_mart_orders(spark))
    assert ids(mart.read()) == [0, 1, 2, 5]


def test_failed_load_leaves_table_unchanged(spark, mart):
    failing_df = mart.read().withColumn(
        "status", when(col("order_id") == 2, raise_error(lit("bad row")))
    )
    with pytest.raises(PySparkException, match="bad row"):
        mart.overwrite(failing_df)
    assert ids(mart.read()) == list(range(7))


def test_load_interrupted_before_manifest_commit_leaves_table_unchanged(
    spark, mart, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(Table, "_publish", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        mart.replace_period(JANUARY, make_mart_orders(spark, {"order_id": 9}))
    assert ids(mart.read()) == list(range(7))
    assert len(mart.unused_folders()) == 1


def test_overwrite_preserves_snapshot_for_existing_readers(spark, mart):
    snapshot_df = mart.read()
    mart.overwrite(make_mart_orders(spark, {"order_id": 9}))
    assert (ids(snapshot_df), ids(mart.read())) == (list(range(7)), [9])


def test_view_matches_table_after_each_load_type(spark, warehouse, mart):
    view = warehouse.define_mart_view()
    assert warehouse.define_mart_view() == view
    loads = [
        lambda: mart.append(
            make_mart_orders(
                spark, {"order_id": 8, "order_date": None}, {"order_id": 9}
            )
        ),
        lambda: mart.replace_months([FEBRUARY.start, None], make_mart_orders(spark)),
        mart.compact,
        lambda: mart.overwrite(make_mart_orders(spark)),
    ]
    for load in loads:
        load()
        assert to_multiset(spark.table(view)) == to_multiset(mart.read())
    assert tuple(spark.table(view).columns) == MART_COLUMNS


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_skewed_partition_of_identical_rows_is_written_by_multiple_tasks(
    spark, warehouse, configure, adaptive
):
    configure(
        {
            "spark.sql.adaptive.enabled": adaptive,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    order = make_mart_orders(spark, {}).first().asDict()
    skewed_df = spark.range(40_000, numPartitions=8).withColumns(
        {name: lit(value) for name, value in order.items()}
    )
    stored_df = warehouse.mart.overwrite(skewed_df)
    assert stored_df.count() == 40_000 and len(stored_df.inputFiles()) > 2


def test_append_once_is_idempotent_after_compaction(spark, warehouse):
    orders_df = make_mart_orders(spark, {})
    assert warehouse.mart.append_once(orders_df, LoadTag("writer", 0)).count() == 1
    warehouse.mart.compact()
    assert warehouse.mart.append_once(orders_df, LoadTag("writer", 0)).count() == 0
    warehouse.mart.append_once(orders_df, LoadTag("writer", 1))
    assert ids(warehouse.mart.read()) == [7, 7]


def test_second_concurrent_load_fails_on_commit_conflict(spark, warehouse, monkeypatch):
    stale_manifest = warehouse.mart.manifest()
    warehouse.mart.append(make_mart_orders(spark, {"order_id": 1}))
    with monkeypatch.context() as patch, pytest.raises(FileExistsError):
        patch.setattr(Table, "manifest", lambda _: stale_manifest)
        warehouse.mart.append(make_mart_orders(spark, {"order_id": 2}))
    assert ids(warehouse.mart.read()) == [1]


def test_missing_tables_are_created_once_with_their_schemas(spark, warehouse):
    warehouse.mart.append(make_mart_orders(spark, {}))
    assert set(warehouse.ensure_tables()) == set(WAREHOUSE_TABLES) - {"order_mart"}
    assert warehouse.ensure_tables() == []
    for name, schema in WAREHOUSE_TABLES.items():
        stored_df = spark.table(f"{warehouse.namespace}.{name}").drop(
            "load_id", "month"
        )
        assert (stored_df.schema, stored_df.count()) == (schema, name == "order_mart")


def test_catalog_entry_of_another_warehouse_is_not_overwritten(
    spark, warehouse, mart, tmp_path
):
    view = warehouse.define_mart_view()
    other_warehouse = replace(warehouse, root=str(tmp_path / "someone else's"))
    other_warehouse.mart.overwrite(make_mart_orders(spark, {}))
    with pytest.raises(ValueError, match="another namespace"):
        other_warehouse.define_mart_view()
    assert ids(spark.table(view)) == list(range(7))
    assert ids(
        spark.table(
            replace(
                other_warehouse, namespace=f"{warehouse.namespace}_2"
            ).define_mart_view()
        )
    ) == [7]


def test_unreachable_catalog_does_not_fail_committed_load(
    spark, warehouse, mart, monkeypatch
):
    def raise_catalog_error(*_):
        raise PySparkException("no answer")

    warehouse.define_mart_view()
    with monkeypatch.context() as patch:
        patch.setattr(spark.catalog, "tableExists", raise_catalog_error)
        mart.append(make_mart_orders(spark, {}))
    assert ids(spark.table(warehouse.define_mart_view())) == list(range(8))


@pytest.mark.parametrize(
    "failing", ["DROP IF EXISTS", "ADD IF NOT EXISTS", "ALTER VIEW"]
)
def test_view_keeps_previous_snapshot_when_catalog_update_fails(
    spark, warehouse, monkeypatch, failing
):
    def fail_matching_sql(statement, original_sql=spark.sql):
        if failing in statement:
            raise PySparkException("no answer")
        return original_sql(statement)

    def load(order_id):
        warehouse.mart.overwrite(
            make_mart_orders(
                spark, {"order_id": order_id}, {"order_id": 9, "order_date": None}
            )
        )

    view = warehouse.define_mart_view()
    load(1)
    load(2)
    with monkeypatch.context() as patch:
        patch.setattr(spark, "sql", fail_matching_sql)
        load(3)
    assert ids(spark.table(view)) == [2, 9]
    load(4)
    assert ids(spark.table(view)) == [4, 9]


def test_ensure_tables_reports_unchanged_row_counts_for_existing_tables(spark, odd_dir):
    existing_counts = {
        name: read_snapshot(spark, odd_dir, name).count()
        for name in ("clean_orders", "dim_region")
    }
    expected = {
        (name, name not in existing_counts, len(schema), existing_counts.get(name, 0))
        for name, schema in WAREHOUSE_TABLES.items()
    }
    assert set(to_tuples(ensure_tables(spark, odd_dir))) == expected


def test_scratch_uses_checkpoint_root_and_cleans_up_only_scoped_files(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file:"))

    unscoped_file = get_first_input_file(scratch.materialize(spark.range(3)))
    with scratch.short_lived_scratch(spark):
        scoped_file = get_first_input_file(scratch.materialize(spark.range(3)))
    assert unscoped_file.is_relative_to(
        get_checkpoint_root(spark).removeprefix("file:")
    )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_fake_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert get_checkpoint_root(make_fake_session("local")) == get_checkpoint_root(
        make_fake_session("local[8]")
    )
    for master in ("local-cluster[2,1,1024]", "yarn"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_root(make_fake_session(master))
