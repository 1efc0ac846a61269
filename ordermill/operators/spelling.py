"""Cluster names that are transitively connected by an edit distance of one."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    overlay,
    sequence,
    when,
    xxhash64,
)

from ordermill.functions.text import normalize_text
from ordermill.operators.components import connected_components
from ordermill.operators.keys import find_duplicate_keys
from ordermill.operators.lookup import lookup
from ordermill.scratch import materialize

_UNMASKED_POSITION = 0


def build_one_edit_edges(spellings: DataFrame) -> DataFrame:
    """Return ``high``/``low`` ``node`` edges that connect all distinct ``spelling`` values one edit apart.

    Avoids pairwise comparison by expanding each name into itself and its single-code-point deletion
    variants. Names with the same variant at the same position differ by a substitution, and each is one
    insertion away from a name equal to that variant. Each group is linked to one of its members rather
    than pairwise, and its size is bounded by the alphabet.
    """
    position = explode(sequence(lit(_UNMASKED_POSITION), length("spelling"))).alias(
        "position"
    )
    is_unmasked = col("position") == _UNMASKED_POSITION
    variant = when(is_unmasked, col("spelling")).otherwise(
        overlay("spelling", lit(""), "position", 1)
    )
    # Few variants are shared. Find them by hash first, so that only those are shuffled as strings.
    hashes = spellings.select("*", position).select(
        "node", "position", xxhash64(variant).alias("digest")
    )
    duplicate_hashes = materialize(
        find_duplicate_keys(hashes, ["digest"]).select("digest")
    )
    candidates = lookup(hashes, duplicate_hashes, ["digest"], "left_semi")
    candidate_spellings = lookup(
        candidates, spellings.select("node", "spelling"), ["node"]
    )
    variants = candidate_spellings.select(
        "node", "position", variant.alias("remainder")
    )

    variant_window = Window.partitionBy("remainder").orderBy("position")
    deletion_node = F.min(when(is_unmasked, col("node"))).over(variant_window)
    min_substitution_node = F.min("node").over(variant_window.rangeBetween(0, 0))
    edges = variants.select(
        "node", coalesce(deletion_node, min_substitution_node).alias("partner")
    )
    return edges.where(col("node") != col("partner")).select(
        greatest("node", "partner").alias("high"), least("node", "partner").alias("low")
    )


def cluster_spelling_variants(members: DataFrame) -> DataFrame:
    """Return each ``id`` and ``name`` with its cluster's lowest id and size, ignoring case and padding."""
    members = members.select("id", "name", normalize_text("name").alias("spelling"))
    spellings = materialize(
        members.groupBy("spelling").agg(
            F.min("id").alias("node"), count("*").alias("members")
        )
    )
    components = connected_components(build_one_edit_edges(spellings))
    clustered = spellings.join(components, "node", "left").withColumn(
        "cluster_id", coalesce("root", "node")
    )
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        F.sum("members").alias("cluster_size")
    )
    clusters = lookup(
        clustered.select("spelling", "cluster_id"), cluster_sizes, ["cluster_id"]
    )
    return lookup(members, clusters, ["spelling"]).drop("spelling")
