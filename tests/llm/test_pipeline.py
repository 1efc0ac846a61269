"""End-to-end tests for the corpus pipeline. The toxic text and the credential are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from ordermill.llm.bpe import decode_documents, load_codec
from ordermill.scratch import materialize
from tests.comparison import to_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.rows import make_df


@pytest.fixture
def corpus_dir(spark, tmp_path):
    make_df(spark, [(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    make_df(
        spark, [(0, generate_text(50, 15))], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    input_texts = {
        1: generate_text(1, 3000),
        2: f"{generate_text(2)}. You worthless idiot!",
        3: generate_text(1, 3000) + " again",
        4: f"{generate_text(4, 500)} {generate_text(50, 15)} {generate_text(5, 500)}",
        5: f"{generate_text(6)} password=k3j9x7q1w5e8r2",
    }
    rows = [*input_texts.items(), *EDGE_CASE_ROWS]
    docs_df, dropped_ids = documents(spark, rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, corpus_dir))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            sorted(
                doc_id
                for (doc_id,) in to_multiset(docs_df.select("doc_id"))
                - to_multiset(output_df.select("doc_id"))
            )
        )
        docs_df = output_df
    assert dropped_ids == [[2], [3, 9002, 9003, 9006], [4], []]

    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    expected_texts = {
        doc_id: text or ""
        for doc_id, text in rows
        if doc_id not in (2, 3, 4, 9002, 9003)
    }
    expected_texts[5] = f"{generate_text(6)} password=[SECRET]"
    assert to_multiset(decode_documents(tokens_df, load_codec())) == Counter(
        expected_texts.items()
    )


def test_empty_corpus_passes_through_every_stage(spark, corpus_dir):
    documents(spark, []).write.parquet(f"{corpus_dir}/documents.parquet")
    tokens_df = corpus_pipeline.run(spark, corpus_dir)
    assert tokens_df.isEmpty() and tokens_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    ]
