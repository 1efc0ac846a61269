import numpy as np
import pytest

from ordermill.llm.corpus import read_table
from ordermill.llm.fitting import sample_by_hash
from ordermill.llm.quality import CoTrainingConfig, fit_quality_model, score_quality
from ordermill.llm.quality_views import extract_quality_features
from ordermill.llm.queries import quality_scores
from tests.comparison import to_multiset, to_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.rows import make_df


def labels(spark, rows):
    return make_df(spark, rows, "doc_id long, quality int")


def test_held_out_scores_are_accurate_and_calibrated(spark, large_dir):
    scored_df = (
        quality_scores(spark, large_dir)
        .where("held_out")
        .join(read_table(spark, large_dir, "labels"), "doc_id")
    )
    y_true, *scores = np.array(
        to_tuples(
            scored_df.select("quality", "score", "content_score", "metadata_score")
        )
    ).T
    combined_accuracy, content_accuracy, metadata_accuracy = (
        np.mean((score >= 0.5) == y_true) for score in scores
    )
    assert (
        combined_accuracy >= 0.98 and min(content_accuracy, metadata_accuracy) >= 0.93
    )
    assert all(
        score.mean() == pytest.approx(y_true.mean(), abs=0.02) for score in scores
    )


def test_content_view_learns_unlabelled_spam_from_metadata_pseudo_labels(spark):
    def make_document(doc_id, filler, source):
        return (
            doc_id,
            " ".join(f"{word} {filler}" for word in generate_text(doc_id, 20).split()),
            "en",
            source,
        )

    good_docs = [make_document(n, "lorem", "library") for n in range(400)]
    labelled_spam = [make_document(n, "cheap", "farm") for n in range(400, 500)]
    unlabelled_spam = [make_document(n, "bonus", "farm") for n in range(500, 800)]
    features_df = extract_quality_features(
        documents(spark, good_docs + labelled_spam + unlabelled_spam)
    )
    labels_df = labels(
        spark,
        [(row[0], 1) for row in good_docs[:100]]
        + [(row[0], 0) for row in labelled_spam],
    )
    baseline_model, cotrained_model = (
        fit_quality_model(
            features_df, labels_df, CoTrainingConfig(exchanges=num_rounds)
        )
        for num_rounds in (0, 2)
    )
    baseline_score, cotrained_score = (
        np.mean(
            to_tuples(
                score_quality(features_df.where("doc_id >= 500"), model).select(
                    "content_score"
                )
            )
        )
        for model in (baseline_model, cotrained_model)
    )
    assert cotrained_score < 0.05 < 0.2 < baseline_score
    assert all(
        pseudo_label_counts["content"] > 0 and pseudo_label_counts["metadata"] > 0
        for pseudo_label_counts in cotrained_model.taught
    )


@pytest.mark.parametrize(
    "marks", [[], [(9001, 1), (9006, 1), (9006, 0), (9004, None), (None, 0), (5, 0)]]
)
def test_scores_edge_case_rows_with_no_labels_or_single_class(spark, marks):
    features_df = extract_quality_features(documents(spark, EDGE_CASE_ROWS))
    scored_rows = to_tuples(
        score_quality(
            features_df,
            fit_quality_model(
                features_df, labels(spark, marks), CoTrainingConfig(exchanges=1)
            ),
        )
    )
    assert len(scored_rows) == len(EDGE_CASE_ROWS) == len(set(scored_rows)) + 1
    assert all(0 <= row[1] <= 1 if marks else row[1] == 0.5 for row in scored_rows)


def test_empty_corpus(spark):
    features_df = extract_quality_features(documents(spark, []))
    assert score_quality(
        features_df,
        fit_quality_model(
            features_df, labels(spark, [(1, 1)]), CoTrainingConfig(exchanges=1)
        ),
    ).isEmpty()


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        to_multiset(
            sample_by_hash(
                spark.range(5000, numPartitions=num_partitions).toDF("doc_id"), 50
            )
        )
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50
