import hashlib
import os
import random
import sys
from collections import Counter

import pyarrow as pa
import pytest
import regex
from tokenizers import Tokenizer

from ordermill.llm.bpe import decode_documents, encode_documents, load_codec
from ordermill.llm.corpus import read_table
from ordermill.llm.queries import token_digests
from tests.comparison import to_multiset, to_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, get_physical_plan
from tests.rows import make_df


@pytest.fixture(scope="module")
def codec():
    return load_codec()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def encode_with_library(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_edge_case_encoding_matches_reference_tokenizer(codec, library):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\x1c\x85\u00a0\u3000'",
        "s",
        "'ll",
        "aa",
        "the",
        "1²",
        "é",
        "😀",
        "中",
        "<|endoftext|>",
        "<|",
        "!",
    ]
    # A letter and a digit added after Unicode 16.0.
    fragments += ["\u088f", "\U00011de0"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    texts += ["a" * 100_001, " " * 5000, "=-" * 5000]
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == encode_with_library(library, texts)
    assert codec.decode(encoded).to_pylist() == texts


def test_pretokenization_matches_reference_for_all_assigned_characters(codec, library):
    chars = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # The contraction is a separate token after a letter, digit or whitespace, but not after punctuation or other marks.
    texts = [f"{char}'s" for char in chars]
    results = zip(
        texts,
        codec.encode(pa.array(texts)).to_pylist(),
        encode_with_library(library, texts),
        strict=True,
    )
    assert [
        f"{ord(text[0]):X}" for text, actual, expected in results if actual != expected
    ] == []


def test_edge_case_rows_round_trip(spark, codec, library):
    encoded_df = encode_documents(documents(spark, EDGE_CASE_ROWS), codec)
    assert [ids for _, ids in to_tuples(encoded_df)] == encode_with_library(
        library, [text for _, text in EDGE_CASE_ROWS]
    )
    assert to_tuples(decode_documents(encoded_df, codec)) == [
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    ]
    assert decode_documents(
        encode_documents(documents(spark, []), codec), codec
    ).isEmpty()


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, codec, library):
    rng = random.Random(0)
    id_lists = [
        rng.choices([*range(300), 50256, 60000], k=rng.randint(0, 12))
        for _ in range(600)
    ]
    df = make_df(
        spark,
        list(enumerate([*id_lists, None, [None, -1, 0]])),
        "doc_id long, token_ids array<int>",
    ).coalesce(1)
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [text for _, text in to_tuples(decode_documents(df, codec))] == [
        *expected,
        "",
        "!",
    ]


def test_corpus_digests_match_reference_tokenizer(spark, data_dir, library):
    doc_ids, texts = zip(
        *to_tuples(read_table(spark, data_dir, "documents").select("doc_id", "text")),
        strict=True,
    )
    digests_df = token_digests(spark, data_dir)
    assert get_physical_plan(digests_df).count("over_texts") == 1
    assert to_multiset(digests_df) == Counter(
        (
            doc_id,
            len(tokens),
            sha256(",".join(map(str, tokens))),
            sha256(library.decode(tokens, False)),
        )
        for doc_id, tokens in zip(
            doc_ids, encode_with_library(library, texts), strict=True
        )
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_codec("word_bpe_49k.json")
