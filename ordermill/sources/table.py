"""Parquet tables with atomic commits.

An in-place Parquet overwrite deletes before it writes, skips partitions that became empty, and can fail
midway. Instead, each load writes to a new folder and then commits a small manifest listing the table's
folders. A load that fails before the commit leaves the table unchanged, and files are never deleted::

    <table>/data/load_id=<random>/month=2024-03-01/*.parquet
    <table>/manifests/0000000007.json

Each table expects a single writer. If two loads run concurrently, the second to commit fails.
"""

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any, NamedTuple, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from ordermill import filesystem
from ordermill.functions.dates import Months, is_in_months, month_of
from ordermill.operators.frames import create_dataframe, union_all
from ordermill.period import Period

CommitMetadata = Mapping[str, Any]

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class LoadTag(NamedTuple):
    """Idempotency key for a load. ``number`` must increase with each load from the same ``writer``."""

    writer: str
    number: int = 0

    @property
    def note(self) -> CommitMetadata:
        return {self.writer: self.number}


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. Version 0 means that the table doesn't exist."""

    version: int = 0
    # Data folders managed by the table, relative to ``data``.
    folders: list[str] = field(default_factory=list)
    # External Parquet path that the table was created from, and the months of it that have since been replaced.
    origin: str | None = None
    superseded: list[str] = field(default_factory=list)
    # Job metadata committed atomically with the data, such as the months that a backfill has completed.
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def superseded_months(self) -> Months:
        return [parse_partition_month(name) for name in self.superseded]

    def without(self, months: Months) -> Self:
        folders = [
            folder
            for folder in self.folders
            if parse_partition_month(folder) not in months
        ]
        superseded = {
            *self.superseded,
            *(f"month={month or NULL_PARTITION}" for month in months),
        }
        return replace(
            self, folders=folders, superseded=sorted(superseded) if self.origin else []
        )

    def months_changed_since(self, previous: Self) -> Months | None:
        """Return the months whose files differ from ``previous``, or ``None`` if any month may have changed."""
        if self.origin != previous.origin:
            return None
        changed = {*self.folders, *self.superseded} ^ {
            *previous.folders,
            *previous.superseded,
        }
        return {parse_partition_month(name) for name in changed}


def parse_partition_month(folder: str) -> date | None:
    value = folder.rpartition("=")[2]
    return None if value == NULL_PARTITION else date.fromisoformat(value)


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table, partitioned by month if it has a ``date_column``.

    Write methods return the written rows, read back from the new files. Counting them is cheap and,
    unlike an accumulator, stays exact when tasks are retried.
    """

    spark: SparkSession
    path: str
    schema: StructType
    date_column: str | None = None
    after_change: Callable[["Table"], None] | None = None
    # Whether to repartition by month before writing.
    regroups: bool = True

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    def manifest(self, version: int | None = None) -> Manifest:
        """Return the manifest for ``version``, or the latest one by default."""
        folder = f"{self.path}/manifests"
        name = (
            _manifest_name(version)
            if version
            else filesystem.find_max_name(self.spark, folder, "*.json")
        )
        return (
            Manifest(**json.loads(filesystem.read_text(self.spark, f"{folder}/{name}")))
            if name
            else Manifest()
        )

    def has_loaded(self, tag: LoadTag) -> bool:
        return self.manifest().notes.get(tag.writer, -1) >= tag.number

    def read(self, months: Months | None = None) -> DataFrame:
        """Read the whole table or the given months. The result is a snapshot, unaffected by later loads."""
        return self._scan(self.manifest(), months)

    def read_period(self, period: Period) -> DataFrame:
        return self.read(period.months()).where(period.contains(self.date_column))

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        return self._scan(Manifest(folders=list(folders)))

    def read_with_folders(
        self, folders: Collection[str], months: Months | None = None
    ) -> DataFrame:
        """Read the given folders and the origin, adding a ``folder`` column that is null for origin rows."""
        origin_df = self._scan(replace(self.manifest(), folders=[]), months)
        origin_df = origin_df.withColumn("folder", lit(None).cast("string"))
        if not (
            folders := [
                folder
                for folder in folders
                if months is None or parse_partition_month(folder) in months
            ]
        ):
            return origin_df
        folder = regexp_extract(
            "_metadata.file_path", r"(load_id=[^/]+(/month=[^/]+)?)/[^/]+\z", 1
        )
        return self.read_folders(folders).withColumn("folder", folder).union(origin_df)

    def fed_from(self, source: "Table", months: Months) -> Self:
        """Return a handle for writing rows read directly from the given months of ``source``.

        If those rows are already partitioned by month, the write skips the shuffle.
        """
        source_manifest = source.manifest()
        return replace(
            self,
            regroups=bool(source_manifest.origin)
            and not {*months} <= {*source_manifest.superseded_months},
        )

    def by_month(self, df: DataFrame) -> DataFrame:
        """Add the ``month`` column, repartition if needed, and sort for a partitioned write."""
        df = df.withColumn("month", month_of(self.date_column))
        return (self._regrouped(df) if self.regroups else df).sortWithinPartitions(
            "month", self.date_column
        )

    def create(self, origin: str | None = None) -> bool:
        """Create the table if it doesn't exist, and return whether it was created.

        The Parquet path ``origin`` provides the initial rows. It is read in place and never modified.
        """
        if self.manifest().version:
            return False
        self._publish(
            Manifest(1, origin=origin and filesystem.qualify_path(self.spark, origin))
        )
        return True

    def append(
        self, df: DataFrame, metadata: CommitMetadata | None = None
    ) -> DataFrame:
        return self._load(df, self.manifest(), metadata)

    def append_once(self, df: DataFrame, tag: LoadTag) -> DataFrame:
        """Append idempotently, skipping the write if the load with this tag is already committed."""
        return (
            self._scan(Manifest())
            if self.has_loaded(tag)
            else self.append(df, tag.note)
        )

    def overwrite(
        self, df: DataFrame, metadata: CommitMetadata | None = None
    ) -> DataFrame:
        current = self.manifest()
        return self._load(df, Manifest(current.version, notes=current.notes), metadata)

    def replace_months(
        self, months: Months, df: DataFrame, metadata: CommitMetadata | None = None
    ) -> DataFrame:
        """Drop the ``months`` partitions and append ``df``, which may be derived from this table and cover any month."""
        return self._load(df, self.manifest().without(months), metadata)

    def replace_folders(
        self,
        folders: Collection[str],
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        split_by: Column | None = None,
    ) -> DataFrame:
        """Remove ``folders`` from the manifest and append ``df``, writing separate folders per ``split_by`` value."""
        current = self.manifest()
        removed_folders = set(folders)
        base_manifest = replace(
            current,
            folders=[
                folder for folder in current.folders if folder not in removed_folders
            ],
        )
        return self._load(df, base_manifest, metadata, split_by)

    def replace_period(self, period: Period, df: DataFrame) -> DataFrame:
        """Replace all rows in ``period`` with ``df``.

        Rows with a null date or outside the period are preserved. Only the two boundary months are read.
        """
        current = self.manifest()
        months = period.months()
        in_period = period.contains(self.date_column)
        retained_df = self._scan(current, months[:1] + months[-1:]).where(~in_period)
        return self._load(retained_df.unionByName(df), current.without(months)).where(
            in_period
        )

    def annotate(self, metadata: CommitMetadata) -> None:
        """Commit metadata without changing any data."""
        current = self.manifest()
        self._publish(
            replace(
                current,
                version=current.version + 1,
                notes={**current.notes, **metadata},
            )
        )

    def compact(self, months: Months | None = None) -> DataFrame:
        """Compact small files in ``months`` or the whole table. A full compaction also detaches the origin."""
        if months is not None:
            return self.replace_months(months, self.read(months))
        return self.overwrite(
            self.read() if self.date_column else self.read().hint("rebalance")
        )

    def unused_folders(self) -> list[str]:
        """List the unreferenced folders left by replaced or failed loads, for a retention policy to expire."""
        load_folders = filesystem.list_names(self.spark, self.data_path)
        folders = {
            folder
            for load_folder in load_folders
            for folder in self._folders_in(load_folder) or [load_folder]
        }
        return [
            f"{self.data_path}/{folder}"
            for folder in sorted(folders - set(self.manifest().folders))
        ]

    def _scan(self, manifest: Manifest, months: Months | None = None) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        dfs = []
        if manifest.origin:
            origin_df = reader.parquet(manifest.origin)
            if months is not None:
                origin_df = origin_df.where(
                    is_in_months(
                        {*months} - {*manifest.superseded_months}, self.date_column
                    )
                )
            elif manifest.superseded:
                origin_df = origin_df.where(
                    ~is_in_months(manifest.superseded_months, self.date_column)
                )
            dfs.append(origin_df)
        if folders := [
            folder
            for folder in manifest.folders
            if months is None or parse_partition_month(folder) in months
        ]:
            dfs.append(
                reader.parquet(*(f"{self.data_path}/{folder}" for folder in folders))
            )
        return union_all(dfs) if dfs else create_dataframe(self.spark, [], self.schema)

    def _folders_in(self, load_folder: str) -> list[str]:
        if not self.date_column:
            return [load_folder]
        return [
            f"{load_folder}/{name}"
            for name in filesystem.list_names(
                self.spark, f"{self.data_path}/{load_folder}"
            )
        ]

    def _load(
        self,
        df: DataFrame,
        base_manifest: Manifest,
        metadata: CommitMetadata | None = None,
        split_by: Column | None = None,
    ) -> DataFrame:
        df = df.select(*self.schema.names).to(self.schema)
        df = self.by_month(df) if self.date_column else df
        new_folders = [
            folder
            for load_folder in self._write(df, split_by)
            for folder in self._folders_in(load_folder)
        ]
        metadata = {**base_manifest.notes, **(metadata or {})}
        self._publish(
            replace(
                base_manifest,
                version=base_manifest.version + 1,
                folders=base_manifest.folders + new_folders,
                notes=metadata,
            )
        )
        return self._scan(Manifest(folders=new_folders))

    def _write(self, df: DataFrame, split_by: Column | None) -> list[str]:
        load_id = uuid4().hex
        partition_columns = ["month"] if self.date_column else []
        if split_by is None:
            df.write.parquet(
                f"{self.data_path}/load_id={load_id}", partitionBy=partition_columns
            )
            return [f"load_id={load_id}"]
        df = df.withColumn(
            "load_id", concat(lit(f"{load_id}-"), F.hex(xxhash64(split_by)))
        )
        df.write.parquet(
            self.data_path, mode="append", partitionBy=["load_id", *partition_columns]
        )
        return [
            load_folder
            for load_folder in filesystem.list_names(self.spark, self.data_path)
            if load_id in load_folder
        ]

    def _regrouped(self, df: DataFrame) -> DataFrame:
        """Repartition so that each small month is written by one task and a skewed month is split across many."""
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
            return df.hint("rebalance", "month")
        return df.repartitionByRange("month", spark_partition_id())

    def _publish(self, manifest: Manifest) -> None:
        name = _manifest_name(manifest.version)
        filesystem.write_text_atomic(
            self.spark, f"{self.path}/manifests", name, json.dumps(asdict(manifest))
        )
        if self.after_change:
            self.after_change(self)
