"""Test that streaming jobs converge to the batch result regardless of micro-batch order or crashes."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, xxhash64

from ordermill.operators import star
from ordermill.operators.cleanse import get_valid_orders
from ordermill.operators.lookup import lookup
from ordermill.period import Period
from ordermill.schemas import DIMENSIONS, LONG, ORDER_COLUMNS, RAW_ORDERS, schema
from ordermill.sources.ledger import KeyedTable
from ordermill.sources.snapshot import read_dimensions, read_snapshot
from ordermill.sources.table import LoadTag, Table
from ordermill.streaming import loads, monitors, queries_sql
from ordermill.streaming.queries import stream_mart_load
from ordermill.streaming.runner import read_parquet_stream
from tests.comparison import assert_matches_sql, to_multiset, to_tuples
from tests.rows import FEBRUARY, JANUARY, clean_orders, make_df, raw_orders


@pytest.fixture
def run_with_crashes(spark, warehouse, tmp_path, monkeypatch):
    """Return a runner that feeds a job its input as two hash-split, out-of-order micro-batches.

    During the second batch, the job crashes once per table, right after the commit, and is restarted.
    """
    original_publish = Table._publish
    crashed_paths = set()

    def publish_then_crash(table, manifest):
        original_publish(table, manifest)
        if table.path not in crashed_paths:
            crashed_paths.add(table.path)
            raise OSError("crash")

    def run(job, df):
        input_dir = str(tmp_path / "inbox")
        checkpoint_dir = str(tmp_path / "checkpoint")
        split_df = df.coalesce(1).withColumn(
            "is_first", xxhash64(monotonically_increasing_id()) > 0
        )
        for batch_filter in ("is_first", "NOT is_first"):
            split_df.where(batch_filter).drop("is_first").write.parquet(
                input_dir, mode="append"
            )
            while True:
                crashes_before = len(crashed_paths)
                try:
                    job(
                        warehouse,
                        read_parquet_stream(spark, input_dir, df.schema),
                        checkpoint_dir,
                    ).awaitTermination()
                    break
                except StreamingQueryException:
                    if len(crashed_paths) == crashes_before:
                        raise
            monkeypatch.setattr(Table, "_publish", publish_then_crash)
        assert crashed_paths

    return run


def test_cleanse_recovers_from_crashes(spark, warehouse, odd_dir, run_with_crashes):
    raw_df = read_snapshot(spark, odd_dir, "raw_orders")
    run_with_crashes(loads.stream_cleanse, raw_df)
    assert_matches_sql(
        warehouse.clean.read(), queries_sql.STREAM_CLEANSE_ORDERS_SQL, odd_dir
    )
    invalid_df = raw_df.join(get_valid_orders(raw_df), "ingest_seq", "left_anti")
    assert to_multiset(
        loads.invalid_rows_table(warehouse).read().drop("reason")
    ) == to_multiset(invalid_df)


def test_status_load_recovers_from_crashes(spark, warehouse, odd_dir, run_with_crashes):
    run_with_crashes(loads.stream_statuses, read_snapshot(spark, odd_dir, "raw_orders"))
    stored_df = (
        loads.order_status_table(warehouse)
        .read()
        .select(*loads.ORDER_STATUS_SCHEMA.names)
    )
    assert_matches_sql(stored_df, queries_sql.STREAM_ORDER_STATUS_SQL, odd_dir)


@pytest.mark.parametrize(
    ("job", "source", "table", "sql"),
    [
        (
            monitors.stream_check_counts,
            "order_mart",
            monitors.check_counts_table,
            queries_sql.STREAM_DQ_MONITOR_SQL,
        ),
        (
            monitors.stream_revenue,
            "raw_orders",
            monitors.daily_revenue_table,
            queries_sql.STREAM_DAILY_REVENUE_SQL,
        ),
        (
            monitors.stream_reject_rates,
            "raw_orders",
            monitors.reject_rates_table,
            queries_sql.STREAM_REJECT_RATES_SQL,
        ),
    ],
    ids=["check counts", "revenue", "reject rates"],
)
def test_monitors_recover_from_crashes(
    spark, warehouse, odd_dir, run_with_crashes, configure, job, source, table, sql
):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    run_with_crashes(job, read_snapshot(spark, odd_dir, source))
    assert_matches_sql(table(warehouse).read(), sql, odd_dir)


def test_mart_load_recovers_from_crashes(spark, warehouse, odd_dir, run_with_crashes):
    orders_df = read_snapshot(spark, odd_dir, "clean_orders")
    run_with_crashes(loads.stream_mart, orders_df)
    members_df = star.union_dimensions(warehouse.read_dimensions())
    assert to_multiset(members_df.drop("id")) == to_multiset(
        star.get_distinct_members(orders_df, DIMENSIONS)
    )
    assert set(to_multiset(members_df.drop("member")).values()) == {1}
    assert to_multiset(warehouse.mart.read()) == to_multiset(
        star.with_member_ids(orders_df, warehouse.read_dimensions())
    )


def test_mart_load_preserves_existing_ids_and_assigns_higher_ids_to_new_members(
    spark, data_dir
):
    mart_df = stream_mart_load(spark, data_dir)
    assert to_multiset(mart_df.select(*ORDER_COLUMNS)) == to_multiset(
        read_snapshot(spark, data_dir, "clean_orders")
    )
    for dimension, members_df in read_dimensions(spark, data_dir).items():
        existing_ids = {
            member: member_id for member_id, member in to_tuples(members_df)
        }
        pairs = set(to_tuples(mart_df.select(dimension.column, dimension.id_column)))
        assert len(pairs) == len(dict(pairs))
        assert set(
            Counter(member_id for _, member_id in pairs if member_id).values()
        ) == {1}
        for value, member_id in pairs:
            if value in existing_ids:
                assert member_id == existing_ids[value]
            elif value is None or not str(value).strip(" "):
                assert member_id is None
            else:
                assert member_id > max(existing_ids.values())


def test_batch_loaded_rows_take_precedence_over_streamed_rows(spark, warehouse):
    loads.cleanse_batch(
        warehouse, raw_orders(spark, {"ingest_seq": 5}), LoadTag("stream", 0)
    )
    warehouse.clean.append(clean_orders(spark, {"order_date": FEBRUARY.end}))
    rows_before = to_multiset(warehouse.clean.read())
    loads.cleanse_batch(
        warehouse,
        raw_orders(spark, {"ingest_seq": 1, "status": "earlier"}),
        LoadTag("stream", 1),
    )
    assert to_multiset(warehouse.clean.read()) == rows_before


@pytest.mark.parametrize("rewrite", ["compaction", "reload of other days"])
def test_deduplication_keeps_earliest_message_after_clean_table_rewrite(
    spark, warehouse, rewrite
):
    loads.cleanse_batch(
        warehouse, raw_orders(spark, {"ingest_seq": 5}), LoadTag("stream", 0)
    )
    if rewrite == "compaction":
        warehouse.clean.compact()
    else:
        warehouse.clean.replace_period(
            Period(JANUARY.start, JANUARY.start), clean_orders(spark)
        )
    for batch_id, (ingest_seq, status) in enumerate(
        [(1, "earliest"), (3, "in between")], start=1
    ):
        message_df = raw_orders(spark, {"ingest_seq": ingest_seq, "status": status})
        loads.cleanse_batch(warehouse, message_df, LoadTag("stream", batch_id))
    assert to_tuples(warehouse.clean.read().select("status")) == [("earliest",)]


@pytest.mark.parametrize(
    "apply",
    [
        loads.cleanse_batch,
        loads.status_batch,
        monitors.revenue_batch,
        monitors.check_counts_batch,
    ],
)
def test_corrections_read_and_rewrite_only_the_affected_batch(
    spark, warehouse, monkeypatch, apply
):
    def process_batch(batch_id, order_ids, seq_offset):
        messages_df = raw_orders(
            spark,
            *({"order_id": f"ORD{n}", "ingest_seq": n + seq_offset} for n in order_ids),
        ).coalesce(1)
        batch_df = (
            get_valid_orders(messages_df)
            if apply is monitors.check_counts_batch
            else messages_df
        )
        apply(warehouse, batch_df, LoadTag("stream", batch_id))

    def list_data_files():
        return {str(path) for path in Path(warehouse.root).rglob("*.parquet")}

    def scan_spy(*args, original_scan=Table._scan):
        df = original_scan(*args)
        scanned_files.update(path.removeprefix("file://") for path in df.inputFiles())
        return df

    def count_rows(files):
        return sum(pq.read_metadata(path).num_rows for path in files)

    for batch_id, order_ids in enumerate(
        [range(5000), range(5000, 5100), range(5100, 10_000)]
    ):
        process_batch(batch_id, order_ids, 0)
    process_batch(3, [10_000], 0)
    existing_files = list_data_files()
    scanned_files = set()
    monkeypatch.setattr(Table, "_scan", scan_spy)
    process_batch(4, range(5000, 5100, 10), -10_000)
    assert (
        count_rows(scanned_files & existing_files) < 250
        and count_rows(list_data_files() - existing_files) < 150
    )


def test_new_orders_are_looked_up_at_most_once_and_resent_orders_twice(
    spark, warehouse, monkeypatch
):
    def count_lookups(batch_id, order_ids):
        def lookup_spy(df, keys_df, *args, **kwargs):
            lookup_counts.update(order_id for (order_id,) in to_tuples(keys_df))
            return lookup(df, keys_df, *args, **kwargs)

        lookup_counts = Counter()
        monkeypatch.setattr("ordermill.sources.ledger.lookup", lookup_spy)
        messages_df = raw_orders(
            spark,
            *(
                {"order_id": f"ORD{n}", "ingest_seq": batch_id * 100 + n}
                for n in order_ids
            ),
        )
        loads.cleanse_batch(warehouse, messages_df, LoadTag("stream", batch_id))
        return lookup_counts

    assert count_lookups(0, [1, 2]) == {}
    assert count_lookups(1, [3, 4]) == {}
    assert count_lookups(2, [2, 5, 6]) == {2: 2, 5: 1, 6: 1}
    assert to_multiset(warehouse.clean.read().select("order_id")) == {
        (n,): 1 for n in range(1, 7)
    }


def test_cleanse_handles_empty_batches_duplicates_and_nulls(spark, warehouse):
    warehouse.clean.append(
        clean_orders(spark, {"order_id": None}, {"order_id": 1}, {"order_id": 1})
    )
    batches = [
        [],
        [
            {"ingest_seq": 9},
            {"ingest_seq": 9},
            {"order_id": None},
            {"order_id": "ORD8", "status": None},
        ],
        [
            {"ingest_seq": None, "status": "unplaced"},
            {"order_id": "ORD1", "status": "resent"},
        ],
        [
            {"ingest_seq": 5, "status": "earlier"},
            {"ingest_seq": 5, "status": "earlier"},
        ],
    ]
    for batch_id, messages in enumerate(batches):
        loads.cleanse_batch(
            warehouse, raw_orders(spark, *messages), LoadTag("stream", batch_id)
        )
        assert warehouse.clean.has_loaded(LoadTag("stream", batch_id))
    stored_rows = to_multiset(warehouse.clean.read().select("order_id", "status"))
    assert stored_rows == {(None, "new"): 1, (1, "new"): 2, (7, "earlier"): 1}
    assert to_multiset(
        loads.invalid_rows_table(warehouse).read().select("order_id")
    ) == {(None,): 1, ("ORD8",): 1}


def test_keyed_table_without_folders_looks_up_keys_in_origin(
    spark, warehouse, tmp_path
):
    table = warehouse.side_table("keys", schema(order_id=LONG))
    keys_df = make_df(spark, [(None,), (1,), (3,)], "order_id long")
    matched_df = KeyedTable(table).rows_of(keys_df)
    assert matched_df.columns == ["order_id", "folder"] and matched_df.isEmpty()
    make_df(spark, [(None,), (1,), (1,), (2,)], "order_id long").write.parquet(
        str(tmp_path / "origin")
    )
    table.create(origin=str(tmp_path / "origin"))
    assert to_multiset(KeyedTable(table).rows_of(keys_df)) == {
        (None, None): 1,
        (1, None): 2,
    }


def test_keyed_table_compacts_small_loads_into_few_folders(spark, warehouse):
    def open_keyed_table():
        table = warehouse.side_table("tallies", schema(order_id=LONG, uses=LONG))
        return KeyedTable(
            table,
            fold=lambda df: df.groupBy("order_id").agg(F.sum("uses").alias("uses")),
            fan_in=3,
        )

    for order_id in range(14):
        open_keyed_table().append(
            make_df(spark, [(None, 1), (order_id, 1)], "order_id long, uses long")
        )
        assert len(open_keyed_table().table.manifest().folders) <= 6
    assert dict(to_tuples(open_keyed_table().read())) == {None: 14} | dict.fromkeys(
        range(14), 1
    )
    keys_df = make_df(spark, [(None,), (3,), (99,)], "order_id long")
    assert dict(
        to_tuples(open_keyed_table().fold(open_keyed_table().rows_of(keys_df)))
    ) == {None: 14, 3: 1}


def test_max_batch_bytes_splits_backlog_into_micro_batches(spark, warehouse, tmp_path):
    input_dir = str(tmp_path / "inbox")
    raw_orders(spark, {}, {}).repartitionByRange(2, "ingest_seq").write.parquet(
        input_dir
    )
    stream_df = read_parquet_stream(spark, input_dir, RAW_ORDERS, max_batch_bytes=1)
    query = monitors.stream_reject_rates(
        warehouse, stream_df, str(tmp_path / "checkpoint")
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1]
