"""Lossless CSV reading and writing.

Files have a header row and use RFC 4180 quoting. An unquoted empty field is null, and a quoted one is an empty
string. The line separator is set explicitly because Spark's auto-detection alters line breaks inside values.
"""

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    element_at,
    isnull,
    split,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from ordermill import schemas
from ordermill.scratch import materialize

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``rows`` to ``folder``, with one file per Spark partition and one subfolder per ``partition_by`` value."""
    writer = rows.write.options(
        lineSep="\n", timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS", **_CSV_OPTIONS
    )
    writer.partitionBy(*partition_by).csv(folder, mode="append")


def parse_csv(
    spark: SparkSession,
    folders: Sequence[str],
    schema: StructType,
    line_end: str = "\n",
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Parse and materialize all records, adding their source ``file_name`` and ``folder_name``.

    Records that don't match ``schema`` keep their raw text in the ``record`` column. Multiline CSV is not
    splittable, so large inputs should be delivered as many files. A file with different columns or line endings
    fails the read. ``derived`` columns are materialized too, so filters on them are pushed down to the scan.
    """
    parsed_df = (
        spark.read.schema(schemas.schema(schema, record=schemas.TEXT))
        .options(
            multiLine=True,
            mode="PERMISSIVE",
            columnNameOfCorruptRecord="record",
            **_CSV_OPTIONS
        )
        .options(lineSep=line_end, enforceSchema=False)
        # Spark reads empty fields as nullValue, then converts every string equal to it to null. Using a
        # sentinel that appears in no file preserves quoted empty strings.
        .options(nullValue=uuid4().hex, emptyValue="")
        .csv(list(folders))
    )
    records_df = parsed_df.select(
        "*", "_metadata.file_name", _extract_folder_name("_metadata.file_path")
    )
    return materialize(records_df.withColumns(dict(derived or {})))


def read_csv(
    spark: SparkSession, folder: str, schema: StructType, line_end: str = "\n"
) -> tuple[DataFrame, DataFrame]:
    """Return the records that match ``schema``, and the ``file_name`` and raw ``record`` of the malformed ones."""
    records_df = parse_csv(spark, [folder], schema, line_end)
    is_valid = isnull("record")
    return records_df.where(is_valid).select(*schema.names), records_df.where(
        ~is_valid
    ).select("file_name", "record")


def compute_folder_fingerprints(
    spark: SparkSession, folders: Sequence[str]
) -> dict[str, int]:
    """Map each folder name to a hash of its file names, sizes and modification times, without opening any file."""
    if not folders:
        return {}
    files_df = spark.read.format("binaryFile").load(list(folders))
    file_hash = xxhash64(substring_index("path", "/", -1), "length", "modificationTime")
    return dict(
        files_df.groupBy(_extract_folder_name("path")).agg(bit_xor(file_hash)).collect()
    )


def _extract_folder_name(path_column: str) -> Column:
    return element_at(split(path_column, "/"), -2).alias("folder_name")
