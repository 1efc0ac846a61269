"""Register stored tables and views in the Spark catalog for SQL access.

Each table is exposed as a view over one of two external Parquet tables, whose partitions are the directories
listed in a manifest. Updates use a blue-green swap: the inactive table is updated first, then a single
statement points the view at it. Readers therefore see either the old rows or the new ones, even if the update
is interrupted. Dropping a partition only removes its metadata; the data files are kept.
"""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.catalog import Table as CatalogEntry

from ordermill import filesystem
from ordermill.functions.dates import build_months_predicate
from ordermill.session import SPARK_ERRORS
from ordermill.sources.table import NULL_PARTITION, Manifest, Table

logger = logging.getLogger(__name__)

# Partition columns appended to a registered table's declared schema.
STORAGE_COLUMNS = ("load_id", "month")


def create_namespace(spark: SparkSession, namespace: str, path: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_qualified_name(namespace)} {_location_clause(spark, path)}"
    )


def create_or_replace_view(
    spark: SparkSession, name: str, table_name: str, columns: Sequence[str]
) -> None:
    """Create or replace a view that selects the given columns from a catalog table."""
    projection = ", ".join(map(_quote_identifier, columns))
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_qualified_name(name)} AS SELECT {projection} FROM {_quote_qualified_name(table_name)}"
    )


def register_table(table: Table, name: str) -> None:
    """Register the current rows of ``table`` as view ``name``. Raise ``ValueError`` if another object has that name."""
    quoted_name = _quote_qualified_name(name)
    manifest = table.manifest()
    entry = _get_catalog_entry(table.spark, name)
    if entry and entry.description != _ownership_comment(table):
        raise ValueError(
            f"{name} already names something other than {table.path}; choose another namespace"
        )
    is_view = bool(entry) and entry.tableType == "VIEW"
    view_ddl = (
        table.spark.sql(f"SHOW CREATE TABLE {quoted_name}").first()[0]
        if is_view
        else ""
    )
    inactive_table = next(
        candidate
        for candidate in (_quote_qualified_name(f"{name}__{suffix}") for suffix in "ab")
        if candidate not in view_ddl
    )
    subqueries = (
        [_build_inherited_rows_query(table, manifest)] if manifest.origin else []
    )
    if manifest.folders or not manifest.origin:
        _register_partitions(table, manifest, inactive_table)
        subqueries.append(f"SELECT * FROM {inactive_table}")
    query = " UNION ALL ".join(subqueries)
    if is_view:
        table.spark.sql(f"ALTER VIEW {quoted_name} AS {query}")
        return
    if entry:
        # Earlier releases registered the external table itself under this name.
        table.spark.sql(f"DROP TABLE {quoted_name}")
    table.spark.sql(
        f"CREATE VIEW {quoted_name} COMMENT {_quote_literal(_ownership_comment(table))} AS {query}"
    )


def follow_change(table: Table, name: str) -> None:
    """Sync the catalog entry ``name`` with ``table``, if it is registered for that table.

    Catalog errors are logged rather than raised: the change is already committed, so a retry could load the
    same rows twice. The catalog catches up on the next commit or registration.
    """
    try:
        entry = _get_catalog_entry(table.spark, name)
        if entry and entry.description == _ownership_comment(table):
            register_table(table, name)
    except SPARK_ERRORS:
        logger.exception("%s still shows the rows from before the last load", name)


def _get_catalog_entry(spark: SparkSession, name: str) -> CatalogEntry | None:
    quoted_name = _quote_qualified_name(name)
    return (
        spark.catalog.getTable(quoted_name)
        if spark.catalog.tableExists(quoted_name)
        else None
    )


def _ownership_comment(table: Table) -> str:
    """Return the comment that marks a catalog entry as owned by this table and therefore safe to modify."""
    return f"Current rows of {filesystem.qualify_path(table.spark, table.path)}"


def _register_partitions(table: Table, manifest: Manifest, target_table: str) -> None:
    spark = table.spark
    partition_ddl = (
        "load_id STRING, month DATE" if table.date_column else "load_id STRING"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {target_table} ({table.schema.toDDL()}) USING parquet "
        f"PARTITIONED BY ({partition_ddl}) {_location_clause(spark, table.data_path)} COMMENT {_quote_literal(_ownership_comment(table))}"
    )
    registered_partitions = {
        row[0] for row in spark.sql(f"SHOW PARTITIONS {target_table}").collect()
    }
    if stale_partitions := registered_partitions - set(manifest.folders):
        spark.sql(
            f"ALTER TABLE {target_table} DROP IF EXISTS {', '.join(_partition_specs(stale_partitions))}"
        )
    if missing_partitions := set(manifest.folders) - registered_partitions:
        spark.sql(
            f"ALTER TABLE {target_table} ADD IF NOT EXISTS {' '.join(_partition_specs(missing_partitions))}"
        )


def _build_inherited_rows_query(table: Table, manifest: Manifest) -> str:
    columns = [
        *map(_quote_identifier, table.schema.names),
        "CAST(NULL AS STRING) AS load_id",
    ]
    if table.date_column:
        columns.append(
            f"trunc({_quote_identifier(table.date_column)}, 'month') AS month"
        )
    query = (
        f"SELECT {', '.join(columns)} FROM parquet.{_quote_identifier(manifest.origin)}"
    )
    if manifest.superseded:
        query += f" WHERE NOT {build_months_predicate(manifest.superseded_months, table.date_column)}"
    return query


def _quote_qualified_name(name: str) -> str:
    return ".".join(_quote_identifier(part) for part in name.split("."))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _location_clause(spark: SparkSession, path: str) -> str:
    return f"LOCATION {_quote_literal(filesystem.qualify_path(spark, path))}"


def _partition_specs(partition_paths: Iterable[str]) -> list[str]:
    def format_column_spec(segment: str) -> str:
        column, _, value = segment.partition("=")
        return (
            f"{column} = NULL" if value == NULL_PARTITION else f"{column} = '{value}'"
        )

    return [
        f"PARTITION ({', '.join(map(format_column_spec, path.split('/')))})"
        for path in sorted(partition_paths)
    ]
