"""Language identification using multinomial naive Bayes over hashed character n-grams.

Tasks count n-grams per language, Spark aggregates the counts, and the log-probabilities are broadcast as a
single matrix. Its size depends on the number of languages and hash buckets, not on the size of the corpus.

Null and empty texts are labeled ``und``, and long texts are processed in full, one window at a time. Rows without
a language get a prediction but are excluded from training. Duplicate rows and rows with a null id get no special
handling, and ties are broken by language name. Other columns are ignored. An empty table returns no rows.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordermill.llm.corpus import sanitize_text
from ordermill.llm.tasks import broadcast_model, map_texts, iter_text_slices

UNDETERMINED = "und"

_WINDOW_SIZE = 2**16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHashing:
    """Hashes character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 17

    @property
    def buckets(self) -> int:
        return 2**self.bits

    def entries(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sparse text-by-bucket count matrix in chunks of each n-gram's row (ascending) and bucket."""
        code_points, rows = _extract_code_points(texts)
        for start in range(0, len(code_points), _WINDOW_SIZE):
            hashes = np.zeros(_WINDOW_SIZE, np.uint32)
            for offset in range(start, start + self.longest):
                next_chars = code_points[offset : offset + _WINDOW_SIZE]
                next_rows = rows[offset : offset + _WINDOW_SIZE]
                hashes = (hashes[: len(next_chars)] ^ next_chars) * _HASH_MULTIPLIER
                within_text = next_rows == rows[start : start + len(next_chars)]
                yield next_rows[within_text], (
                    hashes[within_text] >> (32 - self.bits)
                ).astype(np.intp)


def _extract_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and their row indices, collapsing each run of non-letter ASCII to one space."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    rows = np.repeat(
        np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
    )
    is_separator = (code_points < ord("a")) | (
        (code_points > ord("z")) & (code_points < 128)
    )
    keep_mask = np.ones(len(code_points), bool)
    keep_mask[1:] = ~(is_separator[1:] & is_separator[:-1] & (rows[1:] == rows[:-1]))
    return (
        np.where(is_separator, np.uint32(ord(" ")), code_points)[keep_mask],
        rows[keep_mask],
    )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and per-bucket log-probabilities for each of the sorted ``languages``."""

    hashing: NgramHashing
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            joint = self.log_joint(texts)[:, has_letter]
            predictions[has_letter] = np.array(self.languages, object)[
                joint.argmax(axis=0)
            ]
            scores[has_letter] = 1 / np.exp(joint - joint.max(axis=0)).sum(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), pa.array(scores)],
            ["lang_pred", "score"],
        )

    def log_joint(self, texts: pa.Array) -> np.ndarray:
        """Return the language-by-text joint log-likelihood: log priors plus log-probabilities times sparse counts."""
        joint = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        for rows, buckets in self.hashing.entries(texts):
            starts = np.flatnonzero(np.diff(rows, prepend=np.int32(-1)) != 0)
            for totals, log_probabilities in zip(
                joint, self.log_probabilities, strict=True
            ):
                totals[rows[starts]] += np.add.reduceat(
                    log_probabilities.take(buckets), starts, dtype=np.float64
                )
        return joint


def fit_language_model(
    documents: DataFrame,
    hashing: NgramHashing = NgramHashing(),
    smoothing: float = 0.1,
    max_languages: int = 200,
) -> LanguageModel:
    """Train on every row with a non-null ``lang`` and at least one letter in its text, including duplicates.

    Raises ``ValueError`` for more than ``max_languages`` languages, which bounds the data collected and broadcast.
    """
    labelled = documents.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna(subset="lang")
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values; raise max_languages if they are all languages"
        )
    # An extra bucket holds the document count, which is used for the priors.
    num_buckets = hashing.buckets + 1

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language = defaultdict(lambda: np.zeros(num_buckets, np.int64))
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                chunk = batch[rows].filter(
                    pc.match_substring_regex(batch["text"][rows], r"\pL")
                )
                for language in chunk["lang"].unique():
                    texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
                    bucket_counts = counts_by_language[language.as_py()]
                    bucket_counts[-1] += len(texts)
                    for _, buckets in hashing.entries(texts):
                        np.add.at(bucket_counts, buckets, 1)
        for language, bucket_counts in counts_by_language.items():
            nonzero = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                [pa.repeat(language, len(nonzero)), nonzero, bucket_counts[nonzero]],
                ["lang", "bucket", "uses"],
            )

    partial_counts = labelled.mapInArrow(
        count_ngrams, "lang string, bucket long, uses long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages), num_buckets))
    counts[
        pc.index_in(totals["lang"], languages).to_numpy(), totals["bucket"].to_numpy()
    ] = totals["uses"].to_numpy()
    smoothed = counts[:, :-1] + smoothing
    doc_counts = counts[:, -1]
    log_probabilities = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageModel(
        hashing,
        tuple(languages.to_pylist()),
        np.log(doc_counts / doc_counts.sum()),
        log_probabilities,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, most likely language ``lang_pred`` and posterior ``score``, without a shuffle.

    Ties resolve to the first language by name. Texts without letters, including null and empty ones, are
    labeled ``und`` with score 0, as is every text if the model has no languages.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)
    prediction = map_texts(
        lambda texts: model_broadcast.value.predict(texts),
        "struct<lang_pred:string,score:double>",
    )
    return documents.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )
