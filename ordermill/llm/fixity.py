"""Fixity audits of replicated web archives using Merkle trees.

The leaves are the hashes of a file's records. Each inner node hashes, in order, the children that start in its
offset range, and the root covers the whole file. A file with matching roots is intact. Otherwise the audit descends
only into mismatched nodes, so join sizes scale with the amount of corruption rather than the size of the archive.

Empty and very long records are hashed in full, and identical records are distinguished by offset. If both sides are
unreadable at the same offset, the primary is reported as corrupt. If a file exists on only one side, all of its
records are reported. Two empty folders return no rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from ordermill.llm.warc import index_warc
from ordermill.operators.frames import union_all
from ordermill.operators.lookup import lookup
from ordermill.scratch import materialize
from ordermill.session import run_concurrently

# Bytes covered by a node at each level below the root, giving a fan-out of 32.
DEFAULT_SPANS = (2**16, 2**21, 2**26)

_WHOLE_FILE_SPAN = 2**62
_NODE_KEY = ["file", "offset"]


@dataclass(frozen=True)
class MerkleForest:
    """One Merkle tree per file. ``levels`` runs from leaves to roots, each with ``file``, ``offset``, ``sha256``."""

    spans: tuple[int, ...]
    levels: tuple[DataFrame, ...]

    @property
    def roots(self) -> DataFrame:
        return self.levels[-1]


def hash_archive(
    spark: SparkSession, folder: str, spans: Sequence[int] = DEFAULT_SPANS
) -> MerkleForest:
    """Hash every byte under ``folder`` and build a Merkle tree per file. Each span must evenly divide the next."""
    if any(parent_span % child_span for child_span, parent_span in pairwise(spans)):
        raise ValueError("each span must be a multiple of the one before")
    spans, levels = (*spans, _WHOLE_FILE_SPAN), [index_warc(spark, folder)]
    for span in spans:
        children = sort_array(collect_list(struct("offset", "sha256")))
        serialized_children = transform(
            children, lambda child: concat_ws(":", child["offset"], child["sha256"])
        )
        parents = levels[-1].groupBy("file", _range_start(span).alias("start"))
        parents = parents.agg(
            sha2(concat_ws(",", lit(span), serialized_children), 256).alias("sha256")
        )
        levels.append(materialize(parents.withColumnRenamed("start", "offset")))
    return MerkleForest(spans, tuple(levels))


def _range_start(span: int) -> Column:
    return col("offset") - col("offset") % span


def find_suspect_records(
    primary: MerkleForest, replica: MerkleForest
) -> tuple[DataFrame, DataFrame]:
    """Traverse mismatched nodes from the roots down and return each side's records in the ranges that differ."""
    if primary.spans != replica.spans:
        raise ValueError("trees of different spans can't be compared")
    primary_nodes = primary.roots
    replica_nodes = replica.roots
    for level, span in reversed(list(enumerate(primary.spans))):
        mismatched = materialize(
            _find_mismatched_nodes(primary_nodes, replica_nodes).select(
                "file", col("offset").alias("parent")
            )
        )
        children = (
            forest.levels[level].withColumn("parent", _range_start(span))
            for forest in (primary, replica)
        )
        primary_nodes, replica_nodes = (
            lookup(nodes, mismatched, ["file", "parent"], "left_semi").drop("parent")
            for nodes in children
        )
    return primary_nodes, replica_nodes


def _find_mismatched_nodes(primary: DataFrame, replica: DataFrame) -> DataFrame:
    node = struct("*")
    primary = primary.select(*_NODE_KEY, node.alias("ours"))
    replica = replica.select(*_NODE_KEY, node.alias("theirs"))
    return primary.join(replica, _NODE_KEY, "full").where(
        ~col("ours.sha256").eqNullSafe(col("theirs.sha256"))
    )


def compare_forests(primary: MerkleForest, replica: MerkleForest) -> DataFrame:
    """Return one ``intact`` row per file with matching roots, and one row per mismatched offset in other files.

    ``finding`` is ``primary_corrupt`` or ``replica_corrupt`` if that side's bytes are not a valid record, ``missing``
    if only the primary has a record at the offset, ``extra`` if only the replica does, and ``altered`` otherwise.
    Deleted or inserted bytes shift all later records in the file, so those are reported too.
    """
    finding = (
        when(~col("ours.readable"), "primary_corrupt")
        .when(~col("theirs.readable"), "replica_corrupt")
        .when(col("theirs").isNull(), "missing")
        .when(col("ours").isNull(), "extra")
        .otherwise("altered")
    )
    mismatches = _find_mismatched_nodes(*find_suspect_records(primary, replica)).select(
        "file",
        finding.alias("finding"),
        "offset",
        *(
            coalesce(f"ours.{name}", f"theirs.{name}").alias(name)
            for name in ("length", "record_id", "url")
        ),
        col("ours.sha256").alias("primary_sha256"),
        col("theirs.sha256").alias("replica_sha256"),
    )
    intact_files = primary.roots.join(replica.roots, ["file", "sha256"], "left_semi")
    digests = (
        col("sha256").alias(name) for name in ("primary_sha256", "replica_sha256")
    )
    return union_all(
        [
            mismatches,
            intact_files.select("file", lit("intact").alias("finding"), *digests),
        ]
    )


def audit_replica(
    spark: SparkSession,
    primary: str,
    replica: str,
    spans: Sequence[int] = DEFAULT_SPANS,
) -> DataFrame:
    """Hash two archive folders and compare them with ``compare_forests``. Files are matched by name."""
    return compare_forests(
        *run_concurrently(
            spark, lambda folder: hash_archive(spark, folder, spans), [primary, replica]
        )
    )
