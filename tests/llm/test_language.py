import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm.corpus import read_table
from ordermill.llm.language import NgramHashing, fit_language_model, identify_languages
from ordermill.llm.queries import document_languages
from tests.comparison import to_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_text,
)

HASHING = NgramHashing(longest=3, bits=10)


def bucket_counts(text):
    padded = f" {text} "
    counts = np.zeros(HASHING.buckets)
    ngrams = (
        padded[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(padded) - n + 1)
    )
    for ngram, frequency in Counter(ngrams).items():
        hash_value = 0
        for char in ngram:
            hash_value = (hash_value ^ ord(char)) * 0x9E3779B1 % 2**32
        counts[hash_value >> 22] += frequency
    return counts


def test_model_matches_reference_naive_bayes(spark):
    texts = {
        "aa": [generate_text(1, 15_000), generate_text(2), generate_text(2)],
        "bb": ["привет мир как дела"],
    }
    rows = [
        (0, text.upper() + "!!1", language)
        for language in texts
        for text in texts[language]
    ]
    model = fit_language_model(
        documents(spark, [*rows, (1, "123", "bb"), (2, None, "cc"), (3, "unlabelled")]),
        HASHING,
    )
    counts = np.array(
        [sum(map(bucket_counts, group)) + 0.1 for group in texts.values()]
    )
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True))
    assert model.languages == ("aa", "bb")
    test_texts = ["мир", "q", generate_text(3, 15_000)]
    expected = (
        np.log([[0.75], [0.25]])
        + log_probabilities @ np.array([bucket_counts(text) for text in test_texts]).T
    )
    assert model.log_joint(pa.array(test_texts)) == pytest.approx(expected, rel=1e-6)


def test_handles_edge_case_rows_and_ties(spark):
    model = fit_language_model(
        documents(spark, [(1, "same text", "zz"), (2, "same text", "aa")])
    )
    predictions = to_tuples(
        identify_languages(documents(spark, [*EDGE_CASE_ROWS, (3, "42 €")]), model)
    )
    assert [row[1:] for row in predictions] == [("und", 0.0)] * 3 + [
        ("aa", 0.5)
    ] * 5 + [("und", 0.0)]


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, []))
    assert to_tuples(identify_languages(documents(spark, [(1, "text")]), model)) == [
        (1, "und", 0.0)
    ]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(
            documents(spark, [(n, "text", f"l{n}") for n in range(3)]), max_languages=2
        )


def test_language_count_prunes_text_column(spark, data_dir, monkeypatch):
    corpus_df = read_table(spark, data_dir, "documents")
    plans = []
    original_count = type(corpus_df).count
    monkeypatch.setattr(
        type(corpus_df),
        "count",
        lambda df: plans.append(get_physical_plan(df)) or original_count(df),
    )
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(corpus_df, max_languages=1)
    assert "ReadSchema: struct<lang:string>" in plans[0]


def test_held_out_predictions_are_accurate(spark, data_dir):
    true_languages = dict(
        to_tuples(read_table(spark, data_dir, "documents").select("doc_id", "lang"))
    )
    predictions = document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_languages)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.99
    )
