"""Feature extraction for the two disjoint co-training views of a document: content and metadata."""

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, lit, make_valid_utf8
from pyspark.sql.types import ArrayType, FloatType, StructType

from ordermill.llm.corpus import sanitize_text
from ordermill.llm.tasks import to_list_array, iter_text_slices
from ordermill.scratch import materialize

_TOKEN_BUCKETS, _FIELD_BUCKETS = 128, 32
VIEW_WIDTHS = {"content": _TOKEN_BUCKETS + 6, "metadata": _FIELD_BUCKETS + 7}

_TOKEN_REGEX = re.compile(r"\w+|[^\w\s]+")


def content_view(text: str) -> np.ndarray:
    """Return hashed word and punctuation frequencies, four token-class ratios and two repetition features."""
    token_counts = Counter(_TOKEN_REGEX.findall(text))
    total = max(token_counts.total(), 1)
    frequencies = np.fromiter(token_counts.values(), np.float64) / total
    buckets = (
        np.fromiter(map(zlib.crc32, map(str.encode, token_counts)), np.int64)
        % _TOKEN_BUCKETS
    )
    predicates = (str.islower, str.isupper, str.isdigit, str.isalnum)
    class_ratios = [
        frequencies[np.fromiter(map(predicate, token_counts), bool)].sum()
        for predicate in predicates
    ]
    repetition = [1 - len(token_counts) / total, frequencies.max(initial=0) - 1 / total]
    return np.concatenate(
        [
            np.sqrt(np.bincount(buckets, frequencies, _TOKEN_BUCKETS)),
            class_ratios,
            repetition,
        ]
    )


def metadata_view(text: str, fields: Sequence[str]) -> np.ndarray:
    """Return hashed metadata fields plus size, compression and layout features. No lexical features are used."""
    encoded, lines = text.encode(), text.split("\n")
    size = len(encoded) + 1
    compression_ratio = len(zlib.compress(encoded, 1, -zlib.MAX_WBITS)) / size
    layout = [
        math.log(size),
        math.log(len(lines)),
        math.log1p(max(map(len, lines))),
        len(set(lines)) / len(lines),
        math.log(size / (text.count(" ") + len(lines))),
        math.log(compression_ratio),
        min(compression_ratio, 1),
    ]
    buckets = (
        np.fromiter(map(zlib.crc32, map(str.encode, fields)), np.int64) % _FIELD_BUCKETS
    )
    return np.concatenate([np.bincount(buckets, minlength=_FIELD_BUCKETS), layout])


def extract_quality_features(
    documents_df: DataFrame, fields: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Return ``doc_id`` and the ``content`` and ``metadata`` feature vectors for each row.

    The result is materialized so that the text is read only once. ``fields`` lists the categorical columns
    of the metadata view, where null is a separate category.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                texts = batch["text"][row_slice].to_pylist()
                field_values = batch["fields"][row_slice].to_pylist()
                views = (
                    list(map(content_view, texts)),
                    list(map(metadata_view, texts, field_values)),
                )
                matrices = (np.array(view, np.float32) for view in views)
                list_arrays = [
                    to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
                    for matrix in matrices
                ]
                yield pa.record_batch(
                    [batch["doc_id"][row_slice], *list_arrays], ["doc_id", *VIEW_WIDTHS]
                )

    key_value_pairs = array(
        *(
            concat_ws("=", lit(name), make_valid_utf8(col(name).cast("string")))
            for name in fields
        )
    )
    input_df = documents_df.select(
        "doc_id",
        sanitize_text().alias("text"),
        key_value_pairs.cast("array<string>").alias("fields"),
    )
    schema = StructType([input_df.schema["doc_id"]])
    for view in VIEW_WIDTHS:
        schema.add(view, ArrayType(FloatType()))
    return materialize(input_df.mapInArrow(extract_features, schema))
