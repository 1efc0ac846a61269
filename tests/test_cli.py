import json
from uuid import uuid4

import pytest

from ordermill.cli import main
from ordermill.plans.delivery import read_published
from ordermill.sources.delimited import write_csv
from tests.comparison import to_multiset
from tests.rows import clean_orders, make_feed_orders, make_mart_orders


@pytest.fixture
def run(warehouse):
    return lambda *args: main(
        ["--warehouse", warehouse.root, "--namespace", warehouse.namespace, *args]
    )


def test_generate_and_refresh_period_load_mart_and_run_quality_checks(warehouse, run):
    run("generate", "--rows", "2000")
    run("refresh-period", "--start", "2023-01-01", "--end", "2023-02-28")
    assert warehouse.raw.read().count() == 2000
    assert warehouse.mart.read().dropna().count() == warehouse.clean.read().count() > 50
    # Two checks fail because the synthetic statuses aren't in the allowed list and cancelled orders have nonzero totals.
    log_rows = warehouse.dq_log.read().orderBy("check_id").collect()
    assert [row.status for row in log_rows] == [
        "passed",
        "passed",
        "failed",
        "passed",
        "failed",
    ]


def test_maintenance_commands_run_in_sequence(spark, warehouse, run, tmp_path):
    feed_dir, drop_dir, published_dir = (
        str(tmp_path / name) for name in ("feed", "drop", "published")
    )
    make_feed_orders(spark, {}, {"status": "shipped"}, {"price": 0.0}).coalesce(
        1
    ).write.parquet(feed_dir)
    run("init")
    run("land", f"--folder={feed_dir}", "--strict")
    write_csv(warehouse.raw.read(), drop_dir)
    run("land-csv", f"--folder={drop_dir}")
    run("backfill", "--run-id=history", "--start=2023-01-01", "--end=2023-01-31")
    run("reload-late", "--day=2023-01-01")
    for command in (
        "cleanse",
        "cleanse-all",
        "quarantine",
        "merge-corrections",
        "build-dimensions",
        "reload-mart",
    ):
        run(command)
    for command in (
        "load-mart",
        "repair-mart",
        "merge-variants",
        "compact",
        "sync-replica",
        "refresh-summary",
    ):
        run(command)
    run("check")
    run("publish", f"--folder={published_dir}")
    assert {row.status for row in warehouse.dq_log.read().collect()} == {"passed"}
    assert [row.status for row in read_published(spark, published_dir).collect()] == [
        "shipped"
    ]
    run("land-deliveries", f"--folder={drop_dir}")
    run("erase-inactive", "--before=2024-01-01")
    assert [row.customer_id for row in warehouse.mart.read().collect()] == ["erased"]


def test_stream_command_processes_only_new_files(spark, warehouse, run, tmp_path):
    input_dir = str(tmp_path / "inbox")
    for order_id in (1, 2):
        clean_orders(spark, {"order_id": order_id}).write.parquet(
            input_dir, mode="append"
        )
        run("stream", "mart", f"--folder={input_dir}")
    assert sorted(row.order_id for row in warehouse.mart.read().collect()) == [1, 2]


def test_jdbc_commands_round_trip_table_through_two_databases(
    spark, warehouse, run, tmp_path
):
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    first_config = tmp_path / "first.json"
    second_config = tmp_path / "second.json"
    for config_path in (first_config, second_config):
        config_path.write_text(
            json.dumps(
                {
                    "url": f"jdbc:derby:memory:{uuid4().hex};create=true",
                    "connections": 2,
                }
            )
        )
    warehouse.mart.overwrite(make_mart_orders(spark, {}, {"order_date": None}))

    run("export-table", f"--target={first_config}", "--target-table=mart")
    warehouse.mart.append(make_mart_orders(spark, {"order_id": 8}))
    run(
        "export-period",
        f"--target={first_config}",
        "--target-table=mart",
        "--start=2023-01-01",
        "--end=2023-01-31",
    )
    run(
        "replicate",
        f"--source={first_config}",
        "--source-table=mart",
        f"--target={second_config}",
        "--target-table=mart",
    )
    run(
        "import-table",
        f"--source={second_config}",
        "--source-table=mart",
        "--table=mart_replica",
    )
    assert to_multiset(warehouse.table("mart_replica").read()) == to_multiset(
        warehouse.mart.read()
    )
