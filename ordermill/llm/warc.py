"""Read and write web archives (WARC, ISO 28500), either uncompressed or with one gzip member per record.

Executors stream the files through pyarrow, one record in memory at a time, so a folder may be on any file
system that both Spark and pyarrow can access. The reader tolerates corruption: each unparseable byte range
becomes its own row, and reading resumes at the next record.
"""

import gzip
import hashlib
import io
import math
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lag, lit, sequence, substr, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill import filesystem
from ordermill.llm.corpus import sanitize_text
from ordermill.llm.tasks import iter_text_slices
from ordermill.operators.lookup import lookup
from ordermill.scratch import materialize

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.string(),
        "readable": pa.bool_(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "block": pa.binary(),
    }
)

# Approximate number of bytes that one task reads from a file.
SPLIT_BYTES = 2**27

_VERSION = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 2**13
_LONGEST_HEADER = 2**24
_BATCH_BYTES = 2**22


class _Record(NamedTuple):
    end: int
    headers: dict[str, str]
    block: bytes


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a pyarrow file system and path."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", path), safe=":/@"))


def write_warc(
    pages: DataFrame, folder: str, captured_at: datetime, compression_level: int = 6
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new folder; return each ``file`` and its ``records`` count.

    Each row, including duplicates, becomes a resource record. Each non-empty partition becomes one ``.warc.gz``
    file, committed atomically under the same name on any retry. Null HTML is stored as empty, and the URL header
    is omitted for a null or empty URL. Spaces and control characters in a URL are percent-encoded. Extra columns
    are ignored, and empty input produces an empty folder.
    """
    spark = pages.sparkSession
    folder, date = filesystem.qualify_path(spark, folder), captured_at.astimezone(
        UTC
    ).strftime("%Y-%m-%dT%H:%M:%SZ")
    if filesystem.list_names(spark, folder):
        raise FileExistsError(f"{folder} already holds files")
    filesystem.make_directory(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row_slice in iter_text_slices(batch["html"])
            for row in batch[row_slice].to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        arrow_fs, root = resolve_arrow_path(folder)
        file_name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{root}/_draft-{uuid4().hex}"
        record_count = 0
        with arrow_fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as stream:
            for page in chain([first_row], rows):
                stream.write(
                    gzip.compress(
                        _format_record(**page, date=date), compression_level, mtime=0
                    )
                )
                record_count += 1
        arrow_fs.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch({"file": [file_name], "records": [record_count]})

    sanitized_pages = pages.select(
        "page_id",
        sanitize_text("url").alias("url"),
        sanitize_text("html").alias("html"),
    )
    return materialize(
        sanitized_pages.mapInArrow(write_partition, "file string, records long")
    )


def _format_record(page_id: object, url: str, html: str, date: str) -> bytes:
    block = html.encode()
    digest = hashlib.sha256(block).hexdigest()
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, f'{page_id} {url} {date} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url
        ),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(block)),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def list_warc(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path``, ``length`` and relative path (``file``) of each archive under ``folder``."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    relative_path = substr(
        col("path"), lit(len(filesystem.qualify_path(spark, folder)) + 2)
    )
    return reader.load(folder).select("path", "length", relative_path.alias("file"))


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return one row per record or corrupt byte range, so that a file's rows cover all of its bytes.

    ``offset``, ``length`` and ``sha256`` describe the bytes as stored. A corrupt range has ``readable`` set to
    false and null record fields; a gzip member with multiple records is treated as corrupt. An empty file or
    folder produces no rows.

    Files larger than ``split_bytes`` are indexed first, then read in parallel from known record offsets.
    This costs a second pass over the file but avoids shuffling or materializing ``block``.
    """
    archives = materialize(list_warc(spark, folder))
    is_large = col("length") > split_bytes
    splits = _to_whole_file_splits(archives.where(~is_large))
    if not (large_archives := archives.where(is_large)).isEmpty():
        index_entries = _index_archives(large_archives, split_bytes).where(
            col("readable") | (col("offset") == 0)
        )
        entries_by_split = index_entries.groupBy(
            "file",
            (col("offset") - col("offset") % split_bytes + split_bytes).alias("stop"),
        )
        splits = splits.unionByName(
            lookup(
                entries_by_split.agg(F.min("offset").alias("start")),
                large_archives,
                ["file"],
            )
        )
    return _read_splits(
        _repartition_splits(splits, _task_count(archives, split_bytes)), RECORD_SCHEMA
    )


def index_warc(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return the rows of ``read_warc`` without the ``block`` column, reading large files in parallel.

    Each task starts at the first record in its split. That record may be nested in another, for example when a page
    is itself an archive. In that case the splits are not contiguous, and the affected file is re-read sequentially.
    """
    return _index_archives(materialize(list_warc(spark, folder)), split_bytes)


def _index_archives(archives: DataFrame, split_bytes: int) -> DataFrame:
    schema = RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("block"))
    num_tasks = _task_count(archives, split_bytes)
    start_offsets = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    splits = (
        archives.where("length > 0")
        .withColumn("start", start_offsets)
        .withColumn("stop", col("start") + split_bytes)
    )
    index_entries = materialize(
        _read_splits(
            _repartition_splits(splits, num_tasks),
            schema.append(pa.field("start", pa.int64())),
        )
    )

    misaligned_archives = materialize(
        archives.join(
            _find_files_with_misaligned_splits(index_entries), "file", "left_semi"
        )
    )
    if misaligned_archives.isEmpty():
        return index_entries.drop("start")
    aligned_entries = lookup(
        index_entries.drop("start"),
        misaligned_archives.select("file"),
        ["file"],
        "left_anti",
    )
    return aligned_entries.union(
        materialize(
            _read_splits(
                _to_whole_file_splits(misaligned_archives).repartition(
                    num_tasks, "file"
                ),
                schema,
            )
        )
    )


def _task_count(archives: DataFrame, split_bytes: int) -> int:
    total_bytes = archives.agg(F.sum("length")).first()[0] or 0
    return max(
        math.ceil(total_bytes / split_bytes),
        archives.sparkSession.sparkContext.defaultParallelism,
    )


def _repartition_splits(splits: DataFrame, num_tasks: int) -> DataFrame:
    return splits.repartitionByRange(num_tasks, xxhash64("file", "start"))


def _to_whole_file_splits(archives: DataFrame) -> DataFrame:
    return archives.withColumns({"start": lit(0), "stop": col("length")})


def _find_files_with_misaligned_splits(index_entries: DataFrame) -> DataFrame:
    """Find the files in which a split doesn't start where the previous one ended."""
    split_bounds = F.min("offset").alias("first"), F.max(
        col("offset") + col("length")
    ).alias("end")
    expected_offset = lag("end", default=0).over(
        Window.partitionBy("file").orderBy("start")
    )
    return (
        index_entries.groupBy("file", "start")
        .agg(*split_bounds)
        .withColumn("expected", expected_offset)
        .where("first != expected")
    )


def _read_splits(splits: DataFrame, schema: pa.Schema) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            for row in _scan(**split):
                buffered_bytes += max(row["length"], len(row.get("block", b"")))
                rows.append(row)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return splits.mapInArrow(read_partition, from_arrow_schema(schema))


def _scan(path: str, length: int, file: str, start: int, stop: int) -> Iterator[dict]:
    """Yield a row for each record that begins in ``[start, stop)`` and for any corrupt range that follows it."""
    parse, magic = (
        (_parse_gzip_member, _GZIP_MAGIC)
        if file.endswith(".gz")
        else (_parse_record, _VERSION)
    )
    arrow_fs, arrow_path = resolve_arrow_path(path)
    with io.BufferedReader(
        arrow_fs.open_input_file(arrow_path), _BATCH_BYTES
    ) as stream:

        def find_record_offset(low: int, high: int) -> int:
            return next(
                (
                    pos
                    for pos in _find_magic_offsets(stream, magic, low, high)
                    if parse(stream, pos, length)
                ),
                length,
            )

        offset = find_record_offset(start, min(stop, length)) if start else 0
        while offset < length:
            if not (record := parse(stream, offset, length)):
                end, content = find_record_offset(offset + 1, length), {
                    "readable": False
                }
            elif offset < stop:
                end, content = record.end, _record_to_dict(record)
            else:
                return
            location = {
                "file": file,
                "start": start,
                "offset": offset,
                "length": end - offset,
            }
            yield location | {"sha256": _hash_byte_range(stream, offset, end)} | content
            offset = end


def _record_to_dict(record: _Record) -> dict:
    header_by_column = {
        "record_id": "warc-record-id",
        "record_type": "warc-type",
        "url": "warc-target-uri",
    }
    return {"readable": True, "block": record.block} | {
        column: record.headers.get(header)
        for column, header in header_by_column.items()
    }


def _parse_record(stream: BinaryIO, offset: int, limit: int) -> _Record | None:
    stream.seek(offset)
    if stream.read(len(_VERSION)) != _VERSION or not stream.readline(8).endswith(
        b"\r\n"
    ):
        return None
    headers = {}
    while (line := stream.readline(_LONGEST_HEADER)) != b"\r\n":
        if not line.endswith(b"\r\n") or stream.tell() - offset > _LONGEST_HEADER:
            return None
        name, _, value = line.partition(b":")
        headers[name.decode(errors="replace").lower()] = value.strip().decode(
            errors="replace"
        )
    content_length = headers.get("content-length", "")
    if (
        not re.fullmatch("[0-9]{1,18}", content_length)
        or stream.tell() + int(content_length) > limit
    ):
        return None
    # A corrupt Content-Length may span most of the file, so check the record terminator before reading a large block.
    if (
        int(content_length) > _BATCH_BYTES
        and _peek(stream, int(content_length), len(_BLANK_LINE)) != _BLANK_LINE
    ):
        return None
    block = stream.read(int(content_length))
    return (
        _Record(stream.tell(), headers, block)
        if stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        else None
    )


def _peek(stream: BinaryIO, relative_offset: int, size: int) -> bytes:
    position = stream.tell()
    stream.seek(position + relative_offset)
    data = stream.read(size)
    stream.seek(position)
    return data


def _parse_gzip_member(stream: BinaryIO, offset: int, limit: int) -> _Record | None:
    stream.seek(offset)
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    decompressed = bytearray()
    next_check_size = _BATCH_BYTES
    try:
        while not decompressor.eof and (
            chunk := stream.read(min(_READ_BYTES, limit - stream.tell()))
        ):
            decompressed += decompressor.decompress(chunk)
            # Reject a member with no record or multiple records early, to avoid buffering all of it in memory.
            if len(decompressed) > next_check_size:
                first_record, next_check_size = _parse_record(
                    io.BytesIO(decompressed), 0, len(decompressed)
                ), 2 * len(decompressed)
                if not decompressed.startswith(_VERSION) or (
                    first_record and first_record.end < len(decompressed)
                ):
                    return None
    except zlib.error:
        return None
    size = len(decompressed)
    record = (
        _parse_record(io.BytesIO(decompressed), 0, size) if decompressor.eof else None
    )
    return (
        record._replace(end=stream.tell() - len(decompressor.unused_data))
        if record and record.end == size
        else None
    )


def _find_magic_offsets(
    stream: BinaryIO, magic: bytes, start: int, stop: int
) -> Iterator[int]:
    for offset in range(start, stop, _READ_BYTES):
        stream.seek(offset)
        chunk = stream.read(min(_READ_BYTES, stop - offset) + len(magic) - 1)
        yield from [
            offset + match.start() for match in re.finditer(re.escape(magic), chunk)
        ]


def _hash_byte_range(stream: BinaryIO, start: int, end: int) -> str:
    stream.seek(start)
    digest = hashlib.sha256()
    for offset in range(start, end, _BATCH_BYTES):
        digest.update(stream.read(min(_BATCH_BYTES, end - offset)))
    return digest.hexdigest()
