"""Tables optimized for frequent small loads, whose cost scales with the load size rather than the table size.

Each load only adds folders. Key range statistics are computed once per folder, so key lookups can skip folders
that cannot match. Size-tiered compaction merges folders of similar size once enough of them accumulate, which
keeps both the folder count and write amplification logarithmic.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from ordermill.functions.dates import Months
from ordermill.operators.keys import (
    NULL_RANGE,
    KeyRange,
    compute_covering_ranges,
    is_in_ranges,
    merge_ranges,
    log_bucket,
)
from ordermill.operators.lookup import lookup
from ordermill.sources.table import CommitMetadata, Table, parse_partition_month

_EXTENTS = "extents"
_SPANS_PER_FOLDER = 8


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class KeyedTable:
    """A table that supports lookups by an integer ``key`` column.

    Rows may be change records, which ``fold`` merges into the current state; it must give the same result
    however the rows are grouped. Compaction runs once ``fan_in`` folders share a size tier and month, and
    skips folders that have at least ``full_rows`` rows.
    """

    table: Table
    key: str = "order_id"
    fold: Callable[[DataFrame], DataFrame] = _identity
    fan_in: int = 8
    full_rows: int = 2**24

    def read(self) -> DataFrame:
        """Return the current rows, merging change records on read."""
        return self.fold(self.table.read())

    def rows_of(self, keys_df: DataFrame, months: Months | None = None) -> DataFrame:
        """Return the unmerged stored rows that match ``keys_df``, with their ``folder``. ``keys_df`` must be distinct."""
        folder_stats = self._extents()
        origin = self.table.manifest().origin
        key_ranges = (
            compute_covering_ranges(keys_df, self.key) if folder_stats or origin else []
        )
        folders = [
            folder
            for folder, (_, ranges) in folder_stats.items()
            if _spans_overlap(ranges, key_ranges)
        ]
        candidates_df = self.table.read_with_folders(folders, months).where(
            is_in_ranges(self.key, key_ranges)
        )
        if not folders and not origin:
            # There are no candidates, so skip the lookup, which would still materialize and size ``keys_df``.
            return candidates_df
        return lookup(
            candidates_df, keys_df, keys_df.columns, "left_semi", nulls_match=True
        )

    def append(self, rows: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append ``rows`` and compact any eligible folders in the same commit."""
        rows = rows.select(*self.table.schema.names)
        if folders_to_compact := self._crowded_folders():
            rows = rows.unionByName(
                self.fold(self.table.read_folders(folders_to_compact))
            )
        self._store(folders_to_compact, rows, notes)

    def replace(
        self,
        outdated_df: DataFrame,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        apart: Column | None = None,
    ) -> None:
        """Delete the keys in ``outdated_df``, a result of ``rows_of``, and insert ``rows`` in a single commit.

        Only the folders containing those keys are rewritten. If any key is in the table's origin, the whole table
        is rewritten once. If ``apart`` is given, each of its values gets separate folders and compaction is skipped.
        """
        affected_folders = {
            row.folder for row in outdated_df.select("folder").distinct().collect()
        }
        keys_df = outdated_df.select(self.key).distinct()
        rows = rows.select(*self.table.schema.names)
        if None in affected_folders:
            self.table.overwrite(
                rows.union(lookup(self.table.read(), keys_df, [self.key], "left_anti")),
                notes,
            )
            return
        if folders := sorted(
            {*affected_folders, *(self._crowded_folders() if apart is None else [])}
        ):
            rows = rows.union(
                lookup(
                    self.table.read_folders(folders), keys_df, [self.key], "left_anti"
                )
            )
        self._store(folders, rows, notes, apart)

    def _store(
        self,
        folders: Sequence[str],
        rows: DataFrame,
        notes: CommitMetadata | None,
        apart: Column | None = None,
    ) -> None:
        if not self.table.date_column:
            # Sort by key so that lookups can skip Parquet row groups.
            rows = (
                rows.repartitionByRange(self.key) if folders else rows
            ).sortWithinPartitions(self.key)
        folder_stats = {
            folder: stats
            for folder, stats in self._known_extents.items()
            if folder not in folders
        }
        self.table.replace_folders(
            folders,
            rows,
            {**(notes or {}), f"{_EXTENTS}:{self.key}": folder_stats},
            apart,
        )

    def _crowded_folders(self) -> list[str]:
        def select_full_tiers(
            folders: Collection[str], get_size_tier: Callable[[str], int]
        ) -> list[str]:
            tiers = defaultdict(list)
            for folder in folders:
                tiers[
                    self.table.date_column and parse_partition_month(folder),
                    get_size_tier(folder),
                ].append(folder)
            return list(
                chain.from_iterable(
                    tier for tier in tiers.values() if len(tier) >= self.fan_in
                )
            )

        if not select_full_tiers(self.table.manifest().folders, lambda _: 0):
            return []
        row_counts = {
            folder: count
            for folder, (count, _) in self._extents().items()
            if count < self.full_rows
        }
        return select_full_tiers(
            row_counts,
            lambda folder: int(math.log(row_counts[folder] + 0.5, self.fan_in)),
        )

    @cached_property
    def _known_extents(self) -> dict[str, Sequence]:
        return dict(self.table.manifest().notes.get(f"{_EXTENTS}:{self.key}", {}))

    def _extents(self) -> dict[str, Sequence]:
        """Return each current folder's row count and key ranges, scanning keys only where statistics are missing."""
        folder_stats = self._known_extents
        folders = set(self.table.manifest().folders)
        for removed_folder in folder_stats.keys() - folders:
            del folder_stats[removed_folder]
        if buckets_by_folder := {
            folder: [] for folder in folders - folder_stats.keys()
        }:
            key = col(self.key)
            grouped = (
                self.table.read_with_folders(buckets_by_folder)
                .where(isnotnull("folder"))
                .groupBy("folder", log_bucket(key))
            )
            for folder, _, *bucket_stats in grouped.agg(
                F.count("*"), F.min(key), F.max(key)
            ).collect():
                buckets_by_folder[folder].append(bucket_stats)
            for folder, buckets in buckets_by_folder.items():
                key_ranges = merge_ranges(
                    [(low, high) for _, low, high in buckets], _SPANS_PER_FOLDER
                )
                folder_stats[folder] = sum(count for count, _, _ in buckets), key_ranges
        return folder_stats


def _spans_overlap(
    left_ranges: Collection[KeyRange], right_ranges: Collection[KeyRange]
) -> bool:
    return any(
        (
            left == right
            if NULL_RANGE in (left, right)
            else left[0] <= right[1] and right[0] <= left[1]
        )
        for left in map(tuple, left_ranges)
        for right in right_ranges
    )
