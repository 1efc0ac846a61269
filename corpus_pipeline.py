"""Tokenize raw documents for training after removing toxic text, near-duplicates, benchmark leaks and secrets.

Each stage takes the session, the output of the previous stage, and the corpus directory that contains
``labels`` and ``benchmark``. All but the last stage preserve the input columns, regardless of their
names. Every stage processes long texts without truncation, evaluates duplicate rows and rows with a null
id on their own text, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm.bpe import load_codec, round_trip_documents, token_summary_columns
from ordermill.llm.corpus import is_in_fold, read_table
from ordermill.llm.decontamination import drop_contaminated
from ordermill.llm.secret_scan import redact_secrets
from ordermill.llm.simhash import drop_near_duplicates
from ordermill.llm.toxicity import drop_toxic, fit_toxicity_model
from ordermill.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more. Null and empty texts score as non-toxic.

    One fifth of the labels is held out to evaluate the filter.
    """
    return drop_toxic(
        docs,
        fit_toxicity_model(
            docs, read_table(spark, sf_dir, "labels").where(~is_in_fold(0, 5))
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, with the lowest id. Null and empty texts form one cluster; null ids remain."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact live credentials without dropping any documents. Other texts, including nulls, are unchanged."""
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. A null text yields no tokens."""
    return round_trip_documents(docs, load_codec()).select(
        "doc_id", *token_summary_columns(), "token_ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
