"""Round-trip tests for CSV files and an embedded database (no server required)."""

import itertools
from dataclasses import replace
from datetime import datetime
from uuid import uuid4

import duckdb
import pytest
from py4j.protocol import Py4JJavaError

from ordermill.plans.landing import (
    LandingReport,
    land_files,
    get_rejected_records_table,
)
from ordermill.schemas import RAW_ORDERS, TEXT, schema
from ordermill.sources import delimited
from ordermill.sources.snapshot import read_snapshot
from ordermill.sources.table import Table
from tests.comparison import to_multiset, to_tuples
from tests.rows import make_df, raw_orders


@pytest.fixture
def set_jvm_zone(spark):
    jvm_timezone = spark._jvm.java.util.TimeZone
    original_zone = jvm_timezone.getDefault()
    yield lambda zone_id: jvm_timezone.setDefault(jvm_timezone.getTimeZone(zone_id))
    jvm_timezone.setDefault(original_zone)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    alphabet = [",", '"', "\\", "\n", "\r", " ", "#", "\0", "\ufeff", "😀"]
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    records = [
        (index, timestamp, text, text)
        for index, text in enumerate([None, "null", *texts])
    ]
    df = make_df(spark, records, "n long, at timestamp_ntz, a string, b string")
    delimited.write_csv(df, str(tmp_path / "drop"))
    parsed_df, malformed_df = delimited.read_csv(
        spark, str(tmp_path / "drop"), df.schema
    )
    assert to_multiset(parsed_df) == to_multiset(df)
    assert malformed_df.isEmpty()


def test_malformed_and_oversized_records_are_rejected_once_with_file_name(
    spark, warehouse, odd_dir, tmp_path
):
    raw_df = read_snapshot(spark, odd_dir, "raw_orders")
    delimited.write_csv(raw_df, str(tmp_path / "drop"))
    # Synthetic invalid records: a non-numeric ingest_seq, too few fields, and a region over the length limit.
    invalid_records = ["seven" + "," * 11, "8,,ORD8", "9" + "," * 11 + "x" * 101]
    (tmp_path / "drop" / "broken.csv").write_text(
        "\n".join([",".join(RAW_ORDERS.names), *invalid_records])
    )
    for _ in range(2):
        assert land_files(warehouse, str(tmp_path / "drop")) == LandingReport(
            landed=raw_df.count(), refused=3
        )
    assert to_multiset(warehouse.raw.read()) == to_multiset(raw_df)
    assert to_tuples(
        get_rejected_records_table(warehouse)
        .read()
        .select("file_name", "outcome", "record", "region")
    ) == [
        ("broken.csv", "unreadable", invalid_records[0], None),
        ("broken.csv", "unreadable", invalid_records[1], None),
        ("broken.csv", "too_long", None, "x" * 101),
    ]


def test_initial_load_pushes_down_outcome_filter_and_skips_file_name_lookup(
    spark, warehouse, tmp_path, monkeypatch, capsys, configure
):
    def explain_and_overwrite(table, df, original_overwrite=Table.overwrite):
        df.explain()
        return original_overwrite(table, df)

    delimited.write_csv(
        raw_orders(spark, {}, {"region": "x" * 101}), str(tmp_path / "drop")
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "0"})
    monkeypatch.setattr(Table, "overwrite", explain_and_overwrite)
    monkeypatch.setattr(
        "ordermill.operators.lookup.materialize",
        lambda _: pytest.fail("file names were listed"),
    )
    assert land_files(warehouse, str(tmp_path / "drop")) == LandingReport(
        landed=1, refused=1
    )
    plans = capsys.readouterr().out
    assert (
        plans.count("FileScan") == plans.count("EqualTo(outcome,landed)") == 2
        and "length(" not in plans
    )


def test_only_non_empty_files_replace_their_rejected_records(warehouse, tmp_path):
    def write_and_land(**files):
        (drop_dir := tmp_path / uuid4().hex).mkdir()
        for name, ingest_seqs in files.items():
            records = [f"{ingest_seq}{',' * 11}" for ingest_seq in ingest_seqs]
            (drop_dir / f"{name}.csv").write_text(
                "\n".join([",".join(RAW_ORDERS.names), *records])
            )
        return land_files(warehouse, str(drop_dir))

    # Synthetic records: every field is null except ingest_seq, which may be non-numeric or missing.
    assert write_and_land(emptied=[]) == LandingReport(landed=0, refused=0)
    assert write_and_land(
        mended=["one"], emptied=["two", "two"], absent=["", 4]
    ) == LandingReport(landed=1, refused=4)
    assert write_and_land(mended=[1, 1], emptied=[], added=["five"]) == LandingReport(
        landed=2, refused=1
    )
    assert to_multiset(warehouse.raw.read()) == {(1, *[None] * 11): 2}
    rejected_counts = to_multiset(
        get_rejected_records_table(warehouse).read().select("file_name")
    )
    assert rejected_counts == {
        ("emptied.csv",): 2,
        ("absent.csv",): 1,
        ("added.csv",): 1,
    }


def test_crlf_requires_explicit_line_separator(spark, tmp_path):
    (tmp_path / "windows.csv").write_bytes(b'a,b\r\nx,y\r\n"",\r\n')
    csv_schema = schema(a=TEXT, b=TEXT)
    assert to_tuples(
        delimited.read_csv(spark, str(tmp_path), csv_schema, "\r\n")[0]
    ) == [("x", "y"), ("", None)]
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        delimited.read_csv(spark, str(tmp_path), csv_schema)
