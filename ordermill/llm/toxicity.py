"""Score document toxicity from the clauses matched by a finite-state grammar.

The grammar is fixed. Training learns a corpus-specific abuse lexicon and the coefficients that map clause
weights to a score. A score depends only on the text and the model.

Null or empty texts match no clauses, and long texts are not truncated. Duplicate rows and rows with a null id are
scored normally. Null labels are ignored, conflicting labels resolve to 1, and a score equal to the threshold is
toxic. Extra columns are ignored, or passed through when filtering. Empty input produces empty output.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from heapq import nsmallest
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    explode,
    greatest,
    length,
    lit,
    log1p,
)

from ordermill.llm.clause_grammar import (
    DEFAULT_ABUSE_LEXICON,
    SYMBOL_BY_WORD,
    WORD_REGEX,
    build_clause_matcher,
    normalize_texts,
    stems,
)
from ordermill.llm.corpus import sanitize_text
from ordermill.llm.fitting import (
    resolve_binary_labels,
    sample_by_hash,
    fit_logistic,
    log_odds_to_probability,
)
from ordermill.llm.tasks import (
    to_padded_matrix,
    broadcast_model,
    map_texts,
    iter_text_slices,
)
from ordermill.scratch import materialize

_CLAUSE_ARROW_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "weight": pa.float64(),
    }
)
_CLAUSES_SPARK_TYPE = "array<struct<start:int,end:int,kind:string,weight:double>>"
_STEM_BATCH_SIZE = 2**19


@dataclass(frozen=True)
class ToxicityModel:
    """An abuse lexicon and logistic regression coefficients (intercept, total clause weight, weight density).

    The defaults work without training and classify a document with a single plain insult as toxic.
    """

    abuse: frozenset[str] = DEFAULT_ABUSE_LEXICON
    coefficients: tuple[float, float, float] = (-3.0, 5.0, 0.0)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training parameters. ``max_labelled`` caps the training sample size and ``max_stems`` the lexicon size.

    A stem is a candidate if its count in toxic documents exceeds ``clean_penalty`` times its count in clean
    ones, with counts capped at ``counted_uses`` per document. Each toxic document then votes for the stems of its
    top ``witnesses`` words, and a stem needs votes from ``min_documents`` documents. This excludes rare benign
    words that only co-occur with real abuse in a heavily duplicated text.
    """

    max_labelled: int = 20_000
    max_stems: int = 100_000
    clean_penalty: int = 2
    counted_uses: int = 2
    witnesses: int = 3
    min_documents: int = 2


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``toxic``). Return the default model if there are no usable labels.

    Rows that share an id are deduplicated by keeping the lexicographically greatest text.
    """
    sampled_labels = sample_by_hash(
        resolve_binary_labels(labels, "toxic"), config.max_labelled
    )
    labelled = documents.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = materialize(
        labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )
    lexicon = _learn_abuse_lexicon(sample, config)
    features = array(
        *_evidence_features(_match_clauses(documents.sparkSession, lexicon))
    ).alias("features")
    training_data = (
        sample.select("doc_id", "label", features).toArrow().sort_by("doc_id")
    )
    prior = np.array(ToxicityModel().coefficients)
    coefficients = fit_logistic(
        to_padded_matrix(training_data["features"], 2),
        training_data["label"].to_numpy(),
        prior,
    )
    return ToxicityModel(lexicon, tuple(coefficients.tolist()))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and matched ``clauses``, without a shuffle.

    A null or empty text gets the same score as any text with no matched clauses.
    """
    clauses = _match_clauses(documents.sparkSession, model.abuse)
    return documents.select(
        "doc_id", _score(clauses, model).alias("score"), clauses.alias("clauses")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return documents.where(
        _score(_match_clauses(documents.sparkSession, model.abuse), model) < threshold
    )


def _match_clauses(spark: SparkSession, lexicon: frozenset[str]) -> Column:
    matcher = broadcast_model(spark, build_clause_matcher(lexicon))
    return map_texts(
        lambda texts: pa.array(
            matcher.value.clauses(texts), pa.list_(_CLAUSE_ARROW_TYPE)
        ),
        _CLAUSES_SPARK_TYPE,
    )


def _evidence_features(clauses: Column) -> tuple[Column, Column]:
    """Return log1p of the total clause weight and of the weight per 1,000 characters (length floored at 1,000)."""
    total = aggregate(clauses["weight"], lit(0.0), lambda acc, weight: acc + weight)
    return log1p(total), log1p(total * 1000 / greatest(length("text"), lit(1000)))


def _score(clauses: Column, model: ToxicityModel) -> Column:
    intercept, total_coef, density_coef = model.coefficients
    total, density = _evidence_features(clauses)
    return log_odds_to_probability(
        intercept + total_coef * total + density_coef * density
    )


def _learn_abuse_lexicon(
    sample: DataFrame, config: ToxicityTrainingConfig
) -> frozenset[str]:
    counts = sample.mapInArrow(
        partial(_count_stems, most=config.counted_uses),
        "stem string, toxic long, clean long",
    )
    counts = counts.groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    gain = col("toxic") - config.clean_penalty * col("clean")
    is_default_stem = col("stem").isin(*DEFAULT_ABUSE_LEXICON)
    candidates = counts.where(
        is_default_stem | (gain >= config.min_documents * config.counted_uses)
    )
    sort_keys = (
        is_default_stem.desc(),
        gain.desc(),
        col("stem").endswith("*"),
        -length("stem"),
        "stem",
    )
    ranked = candidates.orderBy(*sort_keys).limit(config.max_stems).collect()
    benign_stems = {row.stem for row in ranked if row.clean > row.toxic}
    ranks = {
        row.stem: rank
        for rank, row in enumerate(ranked)
        if row.stem not in benign_stems
    }
    broadcast_ranks = broadcast_model(sample.sparkSession, ranks)

    def select_top_stems(texts: pa.Array) -> pa.Array:
        rank_by_stem = broadcast_ranks.value
        best_stem = cache(
            lambda word: min(
                filter(rank_by_stem.__contains__, stems(word)),
                key=rank_by_stem.get,
                default=None,
            )
        )
        top_stems = (
            nsmallest(
                config.witnesses, filter(None, map(best_stem, words)), rank_by_stem.get
            )
            for words in _tokenize(texts)
        )
        return pa.array(
            [sorted(set(doc_stems)) for doc_stems in top_stems], pa.list_(pa.string())
        )

    votes = sample.where("label = 1").select(
        explode(map_texts(select_top_stems, "array<string>")).alias("stem")
    )
    learned_stems = (
        votes.groupBy("stem").count().where(col("count") >= config.min_documents)
    )
    return (DEFAULT_ABUSE_LEXICON - benign_stems) | {
        row.stem for row in learned_stems.collect()
    }


def _tokenize(texts: pa.Array) -> Iterator[list[str]]:
    for text in normalize_texts(texts).to_pylist():
        yield [word for word in WORD_REGEX.findall(text) if word not in SYMBOL_BY_WORD]


def _count_stems(
    batches: Iterator[pa.RecordBatch], most: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of each stem in toxic and clean documents, capped at ``most`` per document."""
    toxic_counts, clean_counts = Counter(), Counter()
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    ):
        cached_stems = cache(stems)
        for words, label in zip(
            _tokenize(chunk["text"]), chunk["label"].to_pylist(), strict=True
        ):
            doc_counts = Counter(chain.from_iterable(map(cached_stems, words)))
            for threshold in range(most):
                (toxic_counts if label else clean_counts).update(
                    [stem for stem, count in doc_counts.items() if count > threshold]
                )
        if len(toxic_counts) + len(clean_counts) > _STEM_BATCH_SIZE:
            yield _to_record_batch(toxic_counts, clean_counts)
            toxic_counts, clean_counts = Counter(), Counter()
    yield _to_record_batch(toxic_counts, clean_counts)


def _to_record_batch(toxic_counts: Counter, clean_counts: Counter) -> pa.RecordBatch:
    all_stems = list(toxic_counts.keys() | clean_counts.keys())
    count_arrays = [
        pa.array([counts.get(stem, 0) for stem in all_stems], pa.int64())
        for counts in (toxic_counts, clean_counts)
    ]
    return pa.record_batch(
        [pa.array(all_stems, pa.string()), *count_arrays], ["stem", "toxic", "clean"]
    )
