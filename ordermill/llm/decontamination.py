"""Detects benchmark items in documents using size-partitioned MinHash containment search.

A short item has very low Jaccard similarity with a long document that contains it, so plain MinHash misses it.
Following Zhu et al., "LSH Ensemble" (VLDB 2016), items are partitioned by size. Each partition scans a document
in windows up to the size of its largest items, and uses as many hash functions as its smallest items require. An
item that shares a MinHash value with any window is then verified against the shingles of the whole document.

The index is broadcast in blocks of bounded size, so document text is never shuffled.

Null and empty texts never match, on either side, and long texts are searched in full. Duplicate rows and rows with
a null id are evaluated on their own text. Containment equal to the threshold counts as a leak, and tied items are
all reported. Other columns are ignored, or passed through unchanged when filtering. An empty benchmark marks every
document as clean, and an empty documents table returns no rows.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, size, xxhash64
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from ordermill.llm.corpus import ROW_KEY, pack_documents, row_key_columns, sanitize_text
from ordermill.llm.tasks import (
    to_list_array,
    broadcast_model,
    map_texts,
    iter_text_slices,
)
from ordermill.operators.frames import union_all
from ordermill.operators.lookup import lookup
from ordermill.scratch import materialize

# Words are runs of \w. A byte translation table handles ASCII separators, so the regex has little left to match.
_NON_ASCII_PUNCTUATION_REGEX = re.compile(r"[^\x00-\x7f\w]")
_ASCII_PUNCTUATION_TO_SPACE = re.sub(rb"[^\w\x80-\xff]", b" ", bytes(range(256)))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2**14
# Upper bounds on the initial and final window sizes. A narrower window only produces extra candidates.
_FIRST_WINDOW, _WIDEST_WINDOW = 16, 256


@dataclass(frozen=True)
class LeakSearchConfig:
    """Search settings. A document leaks an item if it contains ``min_containment`` of its distinct word shingles.

    ``miss_rate`` bounds the false negative probability for a leak exactly at that threshold. A benchmark with more
    than ``block_shingles`` shingles is split into blocks of roughly that size, each searched in a separate pass.
    """

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_rate: float = 1e-7
    block_shingles: int = 2_000_000

    def hashes_needed(self, min_item_size: int, window: int) -> int:
        """Return the hash count for ``miss_rate``. A collision needs an item's MinHash to also be a window's minimum."""
        collision_prob = self.min_containment * min_item_size / (min_item_size + window)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))


def hash_shingles(text: str, length: int) -> np.ndarray:
    """Hash word shingles in order, ignoring case and punctuation. A text under ``length`` words is one shingle."""
    tokens = (
        _NON_ASCII_PUNCTUATION_REGEX.sub(" ", text.casefold())
        .encode()
        .translate(_ASCII_PUNCTUATION_TO_SPACE)
        .split()
    )
    token_hashes = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    length = min(length, len(token_hashes))
    hashes = np.zeros(len(token_hashes) - length + 1 if length else 0, np.uint64)
    for offset in range(length):
        hashes = hashes * _HASH_MULTIPLIER + token_hashes[offset : offset + len(hashes)]
    return hashes ^ (hashes >> np.uint64(32))


class _SizePartition:
    """MinHash values for the items in one size class, sorted for binary search."""

    def __init__(
        self,
        window: int,
        items: np.ndarray,
        shingles: pa.ListArray,
        multipliers: np.ndarray,
    ) -> None:
        values = shingles.flatten().to_numpy().view(np.uint64)
        starts = shingles.offsets.to_numpy()[:-1]
        minhashes = np.concatenate(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        self.window = window
        self.hashes = len(multipliers)
        self.minima, item_counts = np.unique(minhashes, return_counts=True)
        self.items = to_list_array(
            np.tile(items, self.hashes)[np.argsort(minhashes)], item_counts
        )
        # A lookup table on the low bits rejects most values before the binary search.
        self.low_bits = np.zeros(2 ** (len(self.minima).bit_length() + 4), bool)
        self.low_bits[self._slots(self.minima)] = True

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return values.view(np.int64) & (len(self.low_bits) - 1)

    def collisions(
        self, signatures: np.ndarray, window_rows: np.ndarray
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield ``(row, items)`` for each row in ``window_rows`` whose windows share a MinHash value with an item."""
        values = signatures[: self.hashes].ravel()
        candidates = np.flatnonzero(self.low_bits.take(self._slots(values)))
        positions = self.minima.searchsorted(values[candidates])
        is_match = self.minima.take(positions, mode="clip") == values[candidates]
        positions = positions[is_match]
        matched_rows = window_rows[candidates[is_match] % len(window_rows)]
        for row in set(matched_rows.tolist()):
            yield row, self.items.take(
                np.unique(positions[matched_rows == row])
            ).flatten().unique().to_pylist()


class _ContainmentIndex:
    """Index over one block of items, each a list of distinct shingle hashes. Items are identified by position."""

    def __init__(self, shingles: pa.ListArray, config: LeakSearchConfig) -> None:
        self.shingles = shingles
        self.min_containment = config.min_containment
        self.sizes = pc.list_value_length(shingles).to_numpy()
        windows = 2 ** np.ceil(np.log2(self.sizes)).astype(np.int64)
        size_classes = {
            int(window): np.flatnonzero(windows == window)
            for window in np.unique(windows)
        }
        hash_counts = {
            window: config.hashes_needed(self.sizes[items].min(), window)
            for window, items in size_classes.items()
        }
        seeds = range(max(hash_counts.values(), default=0))
        self.multipliers = np.array(
            [xxh3_64_intdigest(b"", seed) | 1 for seed in seeds], np.uint64
        )
        self.partitions = [
            _SizePartition(
                window,
                items,
                shingles.take(items),
                self.multipliers[: hash_counts[window]],
            )
            for window, items in size_classes.items()
        ]

    def candidates(
        self, text_shingles: Sequence[np.ndarray]
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield ``(row, candidate items)`` in row order. The same row can be yielded several times.

        Signatures are computed for many short texts at once. Each text is padded to a whole number of windows
        with its last shingle, which does not change any MinHash value.
        """
        if not self.partitions:
            return
        min_window = self.partitions[0].window
        max_window = min(self.partitions[-1].window, _WIDEST_WINDOW)
        padded = [
            np.concatenate([hashes, hashes[-1:].repeat(-len(hashes) % max_window)])
            for hashes in text_shingles
        ]
        shingles = np.concatenate(padded)
        rows = np.repeat(np.arange(len(padded)), list(map(len, padded)))
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            chunk = slice(start, start + _SHINGLE_BATCH_SIZE)
            window = min(min_window, _FIRST_WINDOW)
            matches = []
            shingles_by_offset = np.ascontiguousarray(
                shingles[chunk].reshape(-1, window).T
            )
            signatures = reduce(
                np.minimum,
                (self.multipliers[:, None] * values for values in shingles_by_offset),
            )
            # Window sizes are powers of two, so each partition's signatures are merged from the previous partition's.
            for partition in self.partitions:
                while window < min(partition.window, max_window):
                    signatures = np.minimum(signatures[:, ::2], signatures[:, 1::2])
                    window = 2 * window
                matches += partition.collisions(signatures, rows[chunk][::window])
            yield from sorted(matches, key=itemgetter(0))

    def leaks(
        self, text_shingles: Sequence[np.ndarray]
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(row, item, containment)`` for each candidate that passes the exact containment check."""
        for row, matches in groupby(self.candidates(text_shingles), itemgetter(0)):
            items = sorted(
                {item for _, matched_items in matches for item in matched_items}
            )
            item_shingles = self.shingles.take(items)
            doc_shingles = np.sort(text_shingles[row])
            values = item_shingles.flatten().to_numpy().view(np.uint64)
            is_present = (
                doc_shingles.take(doc_shingles.searchsorted(values), mode="clip")
                == values
            )
            containments = (
                np.add.reduceat(
                    is_present, item_shingles.offsets.to_numpy()[:-1], dtype=np.int64
                )
                / self.sizes[items]
            )
            yield from (
                (row, *leak)
                for leak in zip(items, containments, strict=True)
                if leak[1] >= self.min_containment
            )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one row per document row and ``benchmark`` item (``item_id``, ``text``) it leaks, with ``containment``.

    Duplicate items count once. Texts without words, including nulls, never match. An item shorter than one
    shingle only matches a document consisting of exactly those words, since it could occur anywhere by chance.
    """

    def hash_distinct_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = [
            np.unique(hash_shingles(text, config.shingle_words)).view(np.int64)
            for text in texts.to_pylist()
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    items = benchmark.select(
        "item_id", map_texts(hash_distinct_shingles, "array<long>").alias("shingles")
    )
    items = materialize(items.distinct()).where(size("shingles") > 0)
    total_shingles = items.agg(F.sum(size("shingles"))).first()[0] or 1
    num_blocks = math.ceil(total_shingles / config.block_shingles)
    block_col = pmod(xxhash64("item_id", "shingles"), lit(num_blocks))
    texts = documents.select(*row_key_columns(), sanitize_text().alias("text"))
    return union_all(
        _search_block(texts, items.where(block_col == block_id), config)
        for block_id in range(num_blocks)
    )


def _search_block(
    texts: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    item_ids, shingles = (column.combine_chunks() for column in items.toArrow().columns)
    index_broadcast = broadcast_model(
        texts.sparkSession, (item_ids, _ContainmentIndex(shingles, config))
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, index = index_broadcast.value
        for chunk in (
            batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
        ):
            text_shingles = [
                hash_shingles(text, config.shingle_words)
                for text in chunk["text"].to_pylist()
            ]
            if leaks := list(index.leaks(text_shingles)):
                rows, positions, containments = map(pa.array, zip(*leaks, strict=True))
                keys = chunk.drop_columns("text").take(rows)
                yield keys.append_column("item_id", ids.take(positions)).append_column(
                    "containment", containments
                )

    schema = StructType([*texts.select(*ROW_KEY).schema, items.schema["item_id"]]).add(
        "containment", "double"
    )
    leaks_df = materialize(texts.mapInArrow(search_batches, schema))
    index_broadcast.unpersist()
    return leaks_df


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, leaked item count ``n_items`` and max ``containment``."""
    leaks = find_leaks(documents, benchmark, config).distinct()
    summary = leaks.groupBy(*ROW_KEY).agg(
        count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    joined = lookup(
        documents.select(*row_key_columns()), summary, ROW_KEY, nulls_match=True
    )
    joined = joined.fillna({"n_items": 0, "containment": 0.0})
    return joined.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "containment"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the rows that leak a benchmark item and return the rest unchanged."""
    contaminated_keys = (
        find_leaks(documents, benchmark, config).select(*ROW_KEY).distinct()
    )
    return lookup(
        pack_documents(documents),
        contaminated_keys,
        ROW_KEY,
        "left_anti",
        nulls_match=True,
    ).select("row.*")
