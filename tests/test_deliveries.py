"""Tests for incremental ingestion from a drop folder. The invalid records are synthetic test data."""

import pytest

from ordermill.plans.jobs import JobFailed
from ordermill.plans.landing import DeliveryReport, read_delivered_rows, land_deliveries
from ordermill.schemas import RAW_ORDERS
from ordermill.sources import delimited
from ordermill.sources.table import Table
from tests.comparison import to_multiset


@pytest.fixture
def deliver(tmp_path):
    def write_delivery(name, *records):
        (tmp_path / "drop" / name).mkdir(parents=True, exist_ok=True)
        received_at = "" if name == "undated" else f"{name}-05T10:00:00"
        lines = [
            f"{ingest_seq},{received_at}{',' * 10}{region}"
            for ingest_seq, region in records
        ]
        (tmp_path / "drop" / name / "orders.csv").write_text(
            "\n".join([",".join(RAW_ORDERS.names), *lines])
        )
        return str(tmp_path / "drop")

    return write_delivery


def read_stored_rows(warehouse):
    row_counts = to_multiset(
        read_delivered_rows(warehouse).select(
            "ingest_seq", "delivery", "outcome", "run_number"
        )
    )
    assert set(row_counts.values()) == {1} and warehouse.raw.read().count() == sum(
        row[2] == "landed" for row in row_counts
    )
    return set(row_counts)


def test_redelivery_replaces_only_its_own_rows(warehouse, deliver, monkeypatch):
    deliver("2024-06", (1, "a"), ("two", "b"))
    drop_dir = deliver("2024-07", (3, "c"), (4, "x" * 101), (5, "withdrawn later"))
    assert land_deliveries(warehouse, drop_dir) == DeliveryReport(
        1, ["2024-06", "2024-07"], landed=3, refused=2
    )
    initial_files = set(warehouse.raw.read().inputFiles())

    deliver("2024-07", (3, "c"), (4, "short now"), (6, "x" * 101))
    deliver("undated", (7, "g"))
    assert land_deliveries(warehouse, drop_dir) == DeliveryReport(
        2, ["2024-07", "undated"], landed=3, refused=1
    )
    assert len(initial_files & set(warehouse.raw.read().inputFiles())) == 1

    monkeypatch.delattr(delimited, "parse_csv")
    assert land_deliveries(warehouse, drop_dir) == DeliveryReport(
        3, [], landed=0, refused=0
    )
    assert read_stored_rows(warehouse) == {
        (1, "2024-06", "landed", 1),
        (None, "2024-06", "unreadable", 1),
        (3, "2024-07", "landed", 2),
        (4, "2024-07", "landed", 2),
        (6, "2024-07", "too_long", 2),
        (7, "undated", "landed", 2),
    }


def test_retry_replaces_partial_output_of_failed_run_even_after_compaction(
    warehouse, deliver, monkeypatch
):
    def publish_then_fail(table, manifest, original_publish=Table._publish):
        original_publish(table, manifest)
        if table.path.endswith("quarantine"):
            raise OSError("stopped")

    drop_dir = deliver("2024-07", (1, "a"), (2, "b"), (3, "x" * 101))
    with monkeypatch.context() as patch, pytest.raises(JobFailed):
        patch.setattr(Table, "_publish", publish_then_fail)
        land_deliveries(warehouse, drop_dir)
    warehouse.raw.compact()
    land_deliveries(warehouse, deliver("2024-07", (1, "a"), (3, "x" * 101)))
    assert read_stored_rows(warehouse) == {
        (1, "2024-07", "landed", 1),
        (3, "2024-07", "too_long", 1),
    }
