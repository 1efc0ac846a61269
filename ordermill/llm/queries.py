"""Report queries over a corpus directory with ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from ordermill.llm.bpe import load_codec, round_trip_documents, token_summary_columns
from ordermill.llm.corpus import is_in_fold, read_table
from ordermill.llm.decontamination import flag_contaminated
from ordermill.llm.language import fit_language_model, identify_languages
from ordermill.llm.quality import fit_quality_model, score_quality
from ordermill.llm.quality_views import extract_quality_features
from ordermill.llm.secret_scan import KNOWN_SECRET_KINDS, scan_documents
from ordermill.llm.simhash import group_near_duplicates
from ordermill.llm.top_k import quantize, top_k_inner_products
from ordermill.llm.toxicity import fit_toxicity_model, score_toxicity


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind and verdict, and its ``kind:start:end`` spans.

    ``base_sha256`` is the digest of the spans of known kinds. These cover the full match, so an assignment span
    starts at its keyword. ``spans`` also includes a ``live`` span for each value with that verdict (not widely
    shared and not a placeholder), whether or not its kind is known.
    """
    kind_names = [kind.name for kind in KNOWN_SECRET_KINDS]
    full_matches = transform(
        "secrets", lambda secret: secret.withField("start", secret["match_start"])
    )
    known_secrets = F.filter(
        full_matches, lambda secret: secret["kind"].isin(kind_names)
    )
    live_secrets = transform(
        _filter_secrets("verdict", "live"),
        lambda secret: secret.withField("kind", lit("live")),
    )
    return scan_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(_filter_secrets("kind", kind_name))
            .cast("long")
            .alias(f"n_{kind_name}")
            for kind_name in kind_names
        ),
        sha2(_format_spans(known_secrets, kind_names), 256).alias("base_sha256"),
        _format_spans(concat(known_secrets, live_secrets), [*kind_names, "live"]).alias(
            "spans"
        ),
        *(
            size(_filter_secrets("verdict", verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def _filter_secrets(field: str, value: str) -> Column:
    return F.filter("secrets", lambda secret: secret[field] == value)


def _format_spans(secrets: Column, kind_order: list[str]) -> Column:
    def to_sort_key(secret: Column) -> Column:
        label = concat_ws(":", secret["kind"], secret["start"], secret["end"])
        return struct(
            secret["start"],
            array_position(lit(kind_order), secret["kind"]),
            label.alias("label"),
        )

    return array_join(
        array_distinct(sort_array(transform(secrets, to_sort_key))["label"]), ","
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One fifth of the labels are ``held_out`` for evaluation."""
    documents_df = read_table(spark, data_dir, "documents")
    is_holdout = is_in_fold(0, 5)
    model = fit_toxicity_model(
        documents_df, read_table(spark, data_dir, "labels").where(~is_holdout)
    )
    return score_toxicity(documents_df, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        _predicted_label(),
        size("clauses").alias("n_clauses"),
    )


def _predicted_label() -> Column:
    return (col("score") >= 0.5).cast("int").alias("predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One quarter of the documents are ``held_out`` for evaluation."""
    documents_df = read_table(spark, data_dir, "documents")
    is_holdout = is_in_fold(2, 4)
    predictions_df = identify_languages(
        documents_df, fit_language_model(documents_df.where(~is_holdout))
    )
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of two.
    """
    groups_df = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of any benchmark item's five-word shingles."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by inner product for each id divisible by 50.

    Vector components are quantized to steps of 1/256.
    """
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_k_inner_products(
        vectors_df.where(col("vec_id") % 50 == 0), vectors_df, k=5
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return round_trip_documents(
        read_table(spark, data_dir, "documents"), load_codec()
    ).select("doc_id", *token_summary_columns())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. One fifth of the labels are ``held_out`` for evaluation."""
    features_df = extract_quality_features(read_table(spark, data_dir, "documents"))
    is_holdout = is_in_fold(0, 5)
    model = fit_quality_model(
        features_df, read_table(spark, data_dir, "labels").where(~is_holdout)
    )
    return score_quality(features_df, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        _predicted_label(),
        "content_score",
        "metadata_score",
    )
