"""Tests for WARC I/O and replica audits. All pages and archive corruption are synthetic."""

import gzip
import shutil
import tracemalloc
from collections import Counter
from datetime import UTC, datetime
from itertools import accumulate

import pytest
from pyspark.sql.functions import spark_partition_id

from ordermill.llm import warc
from ordermill.llm.fixity import (
    audit_replica,
    compare_forests,
    hash_archive,
    find_suspect_records,
)
from ordermill.llm.warc import index_warc, read_warc, write_warc
from tests.comparison import to_multiset, to_tuples
from tests.llm.corpora import LONG_TEXT, generate_text, with_conflicting_columns
from tests.rows import make_df

CAPTURED_AT = datetime(2025, 1, 1, tzinfo=UTC)
SPLIT_SIZES = (2**11, 2**13, 2**15)


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "page_id long, url string, html string")
    ).coalesce(2)


def record(number):
    block = generate_text(number).encode()
    return (
        b"WARC/1.0\r\nwarc-record-id: <urn:%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (number, len(block), block)
    )


def write_files(directory, files):
    for name, records in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(b"".join(records))
    return str(directory)


def test_pages_round_trip_through_warc(spark, tmp_path):
    warc_like_html = "\r\n\r\n" + record(1).decode()
    rows = [
        (1, "http://a.example/я", "😀\0"),
        (2, None, None),
        (None, "x y\r\nz", warc_like_html),
        (4, "", LONG_TEXT),
    ]
    archive_dir = tmp_path / "my archive"
    assert (
        sum(
            row.records
            for row in write_warc(
                pages(spark, rows * 2), str(archive_dir), CAPTURED_AT
            ).collect()
        )
        == 8
    )
    urls = ["http://a.example/я", None, "x%20y%0D%0Az", None]
    expected = [
        (True, url, (row[2] or "").encode())
        for url, row in zip(urls, rows, strict=True)
    ]
    assert to_multiset(
        read_warc(spark, str(archive_dir)).select("readable", "url", "block")
    ) == Counter(expected * 2)
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in archive_dir.iterdir()
    )
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, rows), str(archive_dir), CAPTURED_AT)
    replica_dir = shutil.copytree(archive_dir, tmp_path / "copy")
    assert (
        to_tuples(
            audit_replica(spark, str(archive_dir), str(replica_dir)).select("finding")
        )
        == [("intact",)] * 2
    )


def test_reader_recovers_from_corruption_and_accounts_for_every_byte(spark, tmp_path):
    plain = [
        record(0),
        record(1).replace(b"Length: ", b"Length: 99999"),
        record(2),
        b"WARC/1.junk" * 2000,
        record(3),
    ]
    gzipped = [
        gzip.compress(record(0)),
        gzip.compress(record(1))[:-9],
        gzip.compress(record(2)),
        b"\x1f\x8b\x08",
    ]
    files = {"a.warc": plain, "deep/b.warc.gz": gzipped, "empty.warc": []}
    result_df = read_warc(spark, write_files(tmp_path, files)).select(
        "file", "offset", "length", "readable"
    )
    assert sorted(to_tuples(result_df)) == [
        (name, end - len(part), len(part), index % 2 == 0)
        for name, parts in files.items()
        for index, (part, end) in enumerate(
            zip(parts, accumulate(map(len, parts)), strict=True)
        )
    ]


@pytest.mark.parametrize("name", ["wrong_length.warc", "no_record.warc.gz"])
def test_corrupt_data_is_not_buffered_in_memory(tmp_path, name):
    size = 2**26
    if name.endswith(".gz"):
        parts = [gzip.compress(bytes(size), 1), gzip.compress(record(0))]
    else:
        parts = [
            b"WARC/1.0\r\nContent-Length: %d\r\n\r\n" % size,
            bytes(size),
            record(0),
        ]
    path = f"{write_files(tmp_path, {name: parts})}/{name}"
    length = sum(map(len, parts))
    tracemalloc.start()
    try:
        readable = [
            row["readable"] for row in warc._scan(path, length, name, 0, length)
        ]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert readable == [False, True] and peak < size / 2


@pytest.mark.parametrize(
    ("name", "pack"), [("large.warc", bytes), ("large.warc.gz", gzip.compress)]
)
def test_large_valid_record_is_read_in_full(tmp_path, name, pack):
    block = bytes(2**24)
    parts = [
        pack(b"WARC/1.0\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)),
        pack(record(0)),
    ]
    path = f"{write_files(tmp_path, {name: parts})}/{name}"
    length = sum(map(len, parts))
    assert [row["block"] for row in warc._scan(path, length, name, 0, length)] == [
        block,
        generate_text(0).encode(),
    ]


@pytest.mark.parametrize("split_bytes", [len(record(0)), 5000])
def test_split_reads_match_unsplit_reads(spark, tmp_path, split_bytes):
    plain = [record(number) for number in range(12)]
    gzipped = [gzip.compress(part) for part in plain]

    def wrap_in_record(parts):
        block = b"".join(parts)
        return b"WARC/1.0\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)

    files = {
        "sound.warc": plain,
        "damaged.warc": [
            b"junk",
            *plain[:3],
            b"WARC/1.junk" * 600,
            *plain[3:6],
            plain[6][:-20],
        ],
        "damaged.warc.gz": [*gzipped[:5], gzipped[5][:-9], *gzipped[6:], b"\0" * 3000],
        "nested.warc": [plain[0], wrap_in_record(plain), plain[1]],
        "nested.warc.gz": [
            gzipped[0],
            gzip.compress(wrap_in_record(gzipped), compresslevel=0),
            gzipped[1],
        ],
        "empty.warc": [],
    }
    archive_dir = write_files(tmp_path, files)
    unsplit_df = read_warc(spark, archive_dir)
    assert to_multiset(index_warc(spark, archive_dir, split_bytes)) == to_multiset(
        unsplit_df.drop("block")
    )
    assert to_multiset(read_warc(spark, archive_dir, split_bytes)) == to_multiset(
        unsplit_df
    )


def test_large_file_is_hashed_by_multiple_tasks(spark, tmp_path):
    index_df = index_warc(
        spark,
        write_files(tmp_path, {"large.warc": map(record, range(100))}),
        10 * len(record(0)),
    )
    assert index_df.count() == 100 and len(index_df.inputFiles()) >= 8


def test_large_file_is_read_by_multiple_tasks(spark, tmp_path):
    archive_dir = write_files(
        tmp_path, {"large.warc": map(record, range(100)), "small.warc": [record(100)]}
    )
    rows = to_tuples(
        read_warc(spark, archive_dir, 10 * len(record(0))).select(
            "block", spark_partition_id()
        )
    )
    assert Counter(block for block, _ in rows) == Counter(
        generate_text(number).encode() for number in range(101)
    )
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 30


def test_audit_locates_each_corruption_type_and_skips_matching_subtrees(
    spark, tmp_path
):
    plain = [record(number) for number in range(200)]
    gzipped = [gzip.compress(part, mtime=0) for part in plain]

    def flip_bit(parts, index):
        corrupted = bytearray(parts[index])
        corrupted[-30] ^= 1
        return [*parts[:index], bytes(corrupted), *parts[index + 1 :]]

    def make_finding(name, parts, index, finding_type):
        return name, finding_type, sum(map(len, parts[:index])), f"<urn:{index}>"

    file_pairs = {
        "same.warc": (plain, plain),
        "edited.warc": (plain, flip_bit(plain, 150)),
        "rotten.warc.gz": (flip_bit(gzipped, 0), flip_bit(gzipped, 77)),
        "cut.warc": (plain, plain[:199]),
        "grown.warc": (plain[:199], plain),
    }
    primary = write_files(
        tmp_path / "primary",
        {name: pair[0] for name, pair in file_pairs.items()} | {"lost.warc": plain[:1]},
    )
    replica = write_files(
        tmp_path / "replica", {name: pair[1] for name, pair in file_pairs.items()}
    )
    merkle_forests = [
        hash_archive(spark, archive_dir, SPLIT_SIZES)
        for archive_dir in (primary, replica)
    ]
    assert set(
        to_tuples(
            compare_forests(*merkle_forests).select(
                "file", "finding", "offset", "record_id"
            )
        )
    ) == {
        ("same.warc", "intact", None, None),
        make_finding("edited.warc", plain, 150, "altered"),
        make_finding("rotten.warc.gz", gzipped, 0, "primary_corrupt"),
        make_finding("rotten.warc.gz", gzipped, 77, "replica_corrupt"),
        make_finding("cut.warc", plain, 199, "missing"),
        make_finding("grown.warc", plain, 199, "extra"),
        make_finding("lost.warc", plain, 0, "missing"),
    }
    assert find_suspect_records(*merkle_forests)[0].count() < 30


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    assert write_warc(pages(spark, []), archive_dir, CAPTURED_AT).isEmpty()
    assert audit_replica(spark, archive_dir, archive_dir).isEmpty()
