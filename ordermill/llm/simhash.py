"""Near-duplicate detection with SimHash (Charikar, STOC 2002).

Text is read once. Fingerprints are deduplicated before comparison, so the cost of a group depends on its
number of distinct fingerprints rather than its row count.

Null and empty text have fingerprint zero, long text is hashed in full, and a tied bit vote resolves to zero.
Duplicate rows belong to the same group, and a row with a null id can join a group but never supplies its
component id. Other columns are ignored, or passed through by deduplication. Empty input returns no rows.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, coalesce, col, count, explode
from xxhash import xxh64_intdigest

from ordermill.llm.corpus import pack_documents
from ordermill.llm.pigeonring import PigeonringConfig, find_near_duplicate_edges
from ordermill.llm.tasks import map_texts
from ordermill.operators.components import connected_components
from ordermill.operators.lookup import lookup
from ordermill.scratch import materialize

_SEED = 42
_HASH_BATCH_SIZE = 2**15


def fingerprint(shingle_size: int = 3) -> Column:
    """Return the SimHash of ``text`` as a signed long, using a majority vote per bit over the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle counts. Text
    with fewer than ``shingle_size`` words forms a single shingle, and text with no words has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        tokenized_texts = (
            text.lower().split() for text in texts.cast(pa.large_binary()).to_pylist()
        )
        bits = np.array(
            [
                _compute_majority_bits(_iter_shingles(words, shingle_size))
                for words in tokenized_texts
            ]
        )
        return pa.array(np.packbits(bits).view(np.int64))

    return map_texts(compute_fingerprints, "long")


def _iter_shingles(words: list[bytes], shingle_size: int) -> Iterator[bytes]:
    return map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_size, len(words)))
            ),
            strict=False,
        ),
    )


def _compute_majority_bits(shingles: Iterator[bytes]) -> np.ndarray:
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)


def group_near_duplicates(
    documents_df: DataFrame,
    shingle_size: int = 3,
    config: PigeonringConfig = PigeonringConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within a Hamming distance of ``config.max_distance`` are linked. ``component_id`` is the smallest
    id in the connected component, or null if all its ids are null. Null and empty text have fingerprint zero,
    which is linked like any other.
    """
    fingerprints_df = materialize(
        documents_df.select("doc_id", fingerprint(shingle_size).alias("fingerprint"))
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("rows")
        )
    )
    components_df = connected_components(find_near_duplicate_edges(distinct_df, config))
    members_df = components_df.select(
        explode(array("node", "root")).alias("fingerprint"), "root"
    ).distinct()
    # A singleton document is its own component, so keep only duplicated or linked fingerprints.
    grouped_df = distinct_df.join(members_df, "fingerprint", "left").where(
        (col("rows") > 1) | col("root").isNotNull()
    )
    grouped_df = materialize(
        grouped_df.select(
            "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
        )
    )
    component_ids_df = lookup(
        grouped_df,
        grouped_df.groupBy("root").agg(F.min("first").alias("smallest")),
        ["root"],
    )
    fingerprints_df = lookup(
        fingerprints_df,
        component_ids_df.select("fingerprint", "smallest"),
        ["fingerprint"],
    )
    return fingerprints_df.select(
        "doc_id", "fingerprint", coalesce("smallest", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    shingle_size: int = 3,
    config: PigeonringConfig = PigeonringConfig(),
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, unchanged.

    If that id appears on multiple rows, one row is kept per distinct text. All rows with a null id are kept.
    """
    groups_df = group_near_duplicates(documents_df, shingle_size, config).dropna(
        subset="doc_id"
    )
    is_canonical = bool_or(col("doc_id") == col("component_id")).alias("stays")
    id_summary_df = groups_df.groupBy("doc_id").agg(
        is_canonical, count("*").alias("rows")
    )
    duplicate_ids_df = materialize(
        id_summary_df.where(~col("stays") | (col("rows") > 1)).drop("rows")
    )
    packed_df = pack_documents(documents_df)
    deduplicated_df = lookup(packed_df, duplicate_ids_df, ["doc_id"], "left_anti")
    if not (repeated_canonical_ids_df := duplicate_ids_df.where("stays")).isEmpty():
        deduplicated_df = deduplicated_df.union(
            lookup(
                packed_df, repeated_canonical_ids_df, ["doc_id"], "left_semi"
            ).dropDuplicates(["doc_id", "text_hash"])
        )
    return deduplicated_df.select("row.*")
