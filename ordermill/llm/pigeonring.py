"""Finds edges between 64-bit fingerprints within a small Hamming distance, using the pigeonring principle.

Split the bits into a ring of m segments. If two fingerprints differ in at most t bits, there is a starting
segment from which every chain of l consecutive segments differs in at most l * t / m bits (Qin and Xiao,
"Pigeonring: A Principle for Faster Thresholded Similarity Search", VLDB 2018).

Chains that allow no differing bits form the bucket keys. Longer chains prune candidates within a bucket, and the
remaining pairs get a full Hamming distance check. An oversized bucket is split using a new ring over the bits in
which its members can still differ. This bounds the bucket size that any task compares, without losing edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, lit

from ordermill.operators.frames import union_all
from ordermill.operators.lookup import lookup
from ordermill.scratch import materialize

# ``ring_bits`` is the bit mask of a bucket's ring, and ``free_bits`` is the part of that mask outside the bucket key.
_ENTRY_COLUMNS = ("ring_bits", "start", "key", "free_bits", "fingerprint")
_BUCKET_KEY = _ENTRY_COLUMNS[:3]


@dataclass(frozen=True)
class PigeonringConfig:
    """Search settings. ``max_distance`` determines the matches; the other settings only affect performance."""

    max_distance: int = 2
    segments: int = 8
    max_bucket: int = 2048

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < self.segments <= 64:
            raise ValueError(
                "a ring needs more segments than max_distance, and at most 64"
            )

    @property
    def budgets(self) -> np.ndarray:
        """The maximum number of differing bits allowed in a chain of 1, 2, ... segments."""
        return np.arange(1, self.segments + 1) * self.max_distance // self.segments

    @property
    def key_segments(self) -> int:
        return int(np.sum(self.budgets == 0))

    def chains(self, ring_bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the chain bit masks indexed by ring, start and length, and the ring index of each input element."""
        rings, ring_indices = np.unique(ring_bits, return_inverse=True)
        bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
        segment_masks = [
            [
                segment.sum()
                for segment in np.array_split(bits[(ring & bits) != 0], self.segments)
            ]
            for ring in rings
        ]
        rotations = (
            np.add.outer(np.arange(self.segments), np.arange(self.segments))
            % self.segments
        )
        return (
            np.array(segment_masks, np.uint64)
            .reshape(-1, self.segments)[:, rotations]
            .cumsum(axis=2),
            ring_indices,
        )


def find_near_duplicate_edges(
    fingerprints: DataFrame, config: PigeonringConfig = PigeonringConfig()
) -> DataFrame:
    """Return ``high`` to ``low`` edges between distinct ``fingerprint`` values.

    The edges are not the full set of near-duplicate pairs, but they form the same connected components.
    """
    pending = fingerprints.select(
        lit(-1).cast("long").alias("free_bits"), "fingerprint"
    )
    bounded_entries = []
    while True:
        entries = pending.mapInArrow(
            lambda batches: _emit_bucket_entries(batches, config),
            " long, ".join(_ENTRY_COLUMNS) + " long",
        )
        bucket_sizes = (
            entries.where(bit_count("free_bits") >= config.segments)
            .groupBy(*_BUCKET_KEY)
            .count()
        )
        oversized_keys = materialize(
            bucket_sizes.where(col("count") > config.max_bucket).select(*_BUCKET_KEY)
        )
        if oversized_keys.isEmpty():
            break
        bounded_entries.append(
            lookup(entries, oversized_keys, _BUCKET_KEY, "left_anti")
        )
        pending = materialize(
            lookup(entries, oversized_keys, _BUCKET_KEY, "left_semi")
            .select(*_ENTRY_COLUMNS[3:])
            .distinct()
        )
    buckets = (
        union_all([*bounded_entries, entries])
        .drop("free_bits")
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY)
    )
    return buckets.mapInArrow(
        lambda batches: _emit_edges(batches, config), "high long, low long"
    )


def _emit_bucket_entries(
    batches: Iterator[pa.RecordBatch], config: PigeonringConfig
) -> Iterator[pa.RecordBatch]:
    """Emit one bucket entry per fingerprint and chain start segment."""
    for batch in batches:
        ring_bits, fingerprints = (
            column.to_numpy().view(np.uint64) for column in batch.columns
        )
        chain_masks, ring_indices = config.chains(ring_bits)
        for start in range(config.segments):
            key_bits = chain_masks[ring_indices, start, config.key_segments - 1]
            starts = np.full(len(batch), start, np.uint64)
            columns = (
                ring_bits,
                starts,
                fingerprints & key_bits,
                ring_bits & ~key_bits,
                fingerprints,
            )
            yield pa.record_batch(
                [column.view(np.int64) for column in columns], list(_ENTRY_COLUMNS)
            )


def _emit_edges(
    batches: Iterator[pa.RecordBatch], config: PigeonringConfig
) -> Iterator[pa.RecordBatch]:
    for entries in _iter_complete_buckets(batches):
        edges = entries[-1].view(np.int64)[find_near_pairs(entries, config)]
        yield pa.record_batch(list(_reduce_to_star_edges(edges)), ["high", "low"])


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield sorted entries as arrays with one row per column, splitting only at bucket boundaries."""
    carryover = np.empty((len(_BUCKET_KEY) + 1, 0), np.uint64)
    for batch in batches:
        entries = np.hstack(
            [
                carryover,
                np.array([column.to_numpy() for column in batch.columns]).view(
                    np.uint64
                ),
            ]
        )
        in_last_bucket = (entries[:-1] == entries[:-1, -1:]).all(axis=0)
        carryover = entries[:, in_last_bucket]
        yield entries[:, ~in_last_bucket]
    yield carryover


def find_near_pairs(entries: np.ndarray, config: PigeonringConfig) -> np.ndarray:
    """Return a 2 x n index array of same-bucket pairs that pass the chain filters and are within ``max_distance``."""
    ring_bits, starts, _, fingerprints = entries
    chain_masks, ring_indices = config.chains(ring_bits)
    masks = chain_masks[ring_indices, starts]
    budgets = config.budgets
    has_next_in_bucket = np.append(
        (entries[:-1, 1:] == entries[:-1, :-1]).all(axis=0), False
    )
    left_indices = np.flatnonzero(has_next_in_bucket)
    pairs = [np.empty((2, 0), np.intp)]
    for offset in count(1):
        if not len(left_indices):
            return np.hstack(pairs)
        candidates = left_indices
        diff_bits = fingerprints[left_indices] ^ fingerprints[left_indices + offset]
        for chain_end in range(config.key_segments, config.segments - 1):
            within_budget = (
                np.bitwise_count(diff_bits & masks[candidates, chain_end])
                <= budgets[chain_end]
            )
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        matches = candidates[np.bitwise_count(diff_bits) <= config.max_distance]
        pairs.append(np.array([matches, matches + offset]))
        left_indices = left_indices[has_next_in_bucket[left_indices + offset]]


def _reduce_to_star_edges(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link each node only to the smallest node in its component, keeping the edge count linear for dense clusters."""
    nodes, edge_nodes = np.unique(edges, return_inverse=True)
    edge_nodes = edge_nodes.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while np.any((edge_roots := roots[edge_nodes])[0] != edge_roots[1]):
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
    is_leaf = nodes != nodes[roots]
    return nodes[is_leaf], nodes[roots][is_leaf]
