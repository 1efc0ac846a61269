"""Document quality scoring with co-training (Blum and Mitchell, COLT 1998).

One classifier uses content features and another uses metadata features. In each round, both score all
unlabelled documents, and each one's confident predictions become pseudo-labels for the other. Finally, both
are calibrated on held-out labels and blended into a single score.

Null or empty text is treated as a document with no words, long text is not truncated, and null metadata is a
separate category. Duplicate rows get the same score, and rows with a null id are scored but excluded from
training. Null labels are ignored, and conflicting labels resolve to 1. Other columns are ignored. Empty input
returns no rows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    least,
    lit,
    pmod,
    struct,
)

from ordermill.llm.fitting import (
    resolve_binary_labels,
    sample_by_hash,
    fit_logistic,
    linear_score,
    log_odds_to_probability,
)
from ordermill.llm.quality_views import VIEW_WIDTHS
from ordermill.llm.tasks import to_padded_matrix
from ordermill.scratch import materialize

_TEACHER_BY_VIEW = {"content": "metadata", "metadata": "content"}
# Floor the standard deviation so standardisation doesn't amplify low-variance features, such as most hash buckets.
_MIN_FEATURE_STD = 0.1


@dataclass(frozen=True)
class CoTrainingConfig:
    """Sampling and pseudo-labelling settings for co-training.

    At most ``max_labelled`` labelled documents are used, and one in ``calibration_folds`` is held out for
    calibration. A prediction is confident when its class probability is at least ``confidence``. Round n of
    ``exchanges`` samples up to n times ``pseudo_labels`` documents where one view is confident and the other
    does not confidently disagree. Each round replaces the previous pseudo-labels, so errors don't persist.
    """

    max_labelled: int = 20_000
    calibration_folds: int = 4
    exchanges: int = 3
    pseudo_labels: int = 2000
    confidence: float = 0.95


@dataclass(frozen=True)
class QualityModel:
    """Fitted coefficients of the co-trained classifiers.

    ``views`` holds the intercept and weights of each view's calibrated log-odds, and ``blend`` holds those that
    combine the two. ``taught`` records how many pseudo-labels each view received in each round.
    """

    views: dict[str, np.ndarray]
    blend: np.ndarray
    taught: tuple[dict[str, int], ...]


def fit_quality_model(
    features_df: DataFrame,
    labels_df: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Co-train on the output of ``extract_quality_features`` and ``labels_df`` (``doc_id``, ``quality``).

    Labelled rows are deduplicated by id. With no usable labels, the model scores every document 0.5.
    """
    sampled_labels_df = materialize(
        sample_by_hash(resolve_binary_labels(labels_df, "quality"), config.max_labelled)
    )
    in_calibration_fold = pmod(F.hash("doc_id"), lit(config.calibration_folds)) == 0
    labelled = _collect_views(
        sampled_labels_df.withColumn("calibrates", in_calibration_fold), features_df
    )
    features = _to_feature_matrices(labelled)
    labels = labelled["label"].to_numpy()
    is_holdout = labelled["calibrates"].to_numpy()

    unlabelled_df = features_df.dropna(subset="doc_id").join(
        broadcast(sampled_labels_df), "doc_id", "left_anti"
    )
    view_weights, pseudo_label_counts = {
        view: _fit_view(features[view][~is_holdout], labels[~is_holdout])
        for view in VIEW_WIDTHS
    }, []
    for round_number in range(1, config.exchanges + 1):
        pseudo_labelled = _generate_pseudo_labels(
            unlabelled_df, view_weights, round_number, config
        )
        pseudo_label_counts.append(
            {
                view: len(pseudo_labels)
                for view, (_, pseudo_labels) in pseudo_labelled.items()
            }
        )
        view_weights = {
            view: _fit_view(
                np.vstack([features[view][~is_holdout], pseudo_features]),
                np.concatenate([labels[~is_holdout], pseudo_labels]),
            )
            for view, (pseudo_features, pseudo_labels) in pseudo_labelled.items()
        }

    view_weights = {
        view: _calibrate(weights, features[view][is_holdout], labels[is_holdout])
        for view, weights in view_weights.items()
    }
    holdout_log_odds = np.column_stack(
        [
            linear_score(features[view][is_holdout], weights)
            for view, weights in view_weights.items()
        ]
    )
    return QualityModel(
        view_weights,
        fit_logistic(holdout_log_odds, labels[is_holdout], np.array([0, 0.5, 0.5])),
        tuple(pseudo_label_counts),
    )


def score_quality(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, the blended ``score``, ``content_score`` and ``metadata_score`` for each row.

    Scores range from 0 to 1, and higher is better. Null or empty text is scored as a document with no words,
    and identical rows get the same scores.
    """
    log_odds_df = _with_view_log_odds(features_df, model.views)
    intercept, *blend_weights = model.blend.tolist()
    blended_log_odds = sum(
        (
            weight * col(f"{view}_odds")
            for view, weight in zip(model.views, blend_weights, strict=True)
        ),
        intercept,
    )
    view_scores = (
        log_odds_to_probability(col(f"{view}_odds")).alias(f"{view}_score")
        for view in model.views
    )
    return log_odds_df.select(
        "doc_id", log_odds_to_probability(blended_log_odds).alias("score"), *view_scores
    )


def _generate_pseudo_labels(
    unlabelled_df: DataFrame,
    view_weights: dict[str, np.ndarray],
    round_number: int,
    config: CoTrainingConfig,
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return each view's features and pseudo-labels for sampled documents the other view predicts confidently."""
    threshold = math.log(config.confidence / (1 - config.confidence))
    log_odds_cols = [f"{view}_odds" for view in view_weights]
    confident_df = _with_view_log_odds(unlabelled_df, view_weights).where(
        (greatest(*log_odds_cols) >= threshold) != (least(*log_odds_cols) <= -threshold)
    )
    confident_df = materialize(confident_df.select("doc_id").distinct())
    sample_df = sample_by_hash(
        confident_df, round_number * config.pseudo_labels, seed=round_number
    )
    features = _to_feature_matrices(_collect_views(sample_df, unlabelled_df))
    pseudo_labelled = {}
    for view, teacher in _TEACHER_BY_VIEW.items():
        teacher_log_odds = linear_score(features[teacher], view_weights[teacher])
        is_confident = np.abs(teacher_log_odds) >= threshold
        pseudo_labelled[view] = (
            features[view][is_confident],
            teacher_log_odds[is_confident] > 0,
        )
    return pseudo_labelled


def _collect_views(sample_df: DataFrame, features_df: DataFrame) -> pa.Table:
    """Collect a bounded sample of ids and their feature views to the driver, one row per id."""
    joined = features_df.join(broadcast(sample_df), "doc_id").groupBy(
        *sample_df.columns
    )
    joined = joined.agg(F.max(struct(*VIEW_WIDTHS)).alias("views"))
    return joined.select(*sample_df.columns, "views.*").toArrow().sort_by("doc_id")


def _with_view_log_odds(
    features_df: DataFrame, view_weights: dict[str, np.ndarray]
) -> DataFrame:
    return features_df.withColumns(
        {
            f"{view}_odds": _view_log_odds(view, weights)
            for view, weights in view_weights.items()
        }
    )


def _view_log_odds(view: str, weights: np.ndarray) -> Column:
    @arrow_udf("double")
    def log_odds(features: pa.Array) -> pa.Array:
        return pa.array(
            linear_score(to_padded_matrix(features, len(weights) - 1), weights)
        )

    return log_odds(view)


def _to_feature_matrices(table: pa.Table) -> dict[str, np.ndarray]:
    return {
        view: to_padded_matrix(table[view], width)
        for view, width in VIEW_WIDTHS.items()
    }


def _fit_view(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression on standardised features and return its coefficients on the original scale."""
    zero_weights = np.zeros(features.shape[1] + 1)
    if not len(labels):
        return zero_weights
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), _MIN_FEATURE_STD)
    coefficients = fit_logistic((features - mean) / std, labels, zero_weights)
    weights = coefficients[1:] / std
    return np.concatenate([[coefficients[0] - mean @ weights], weights])


def _calibrate(
    weights: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling and fold it into the weights."""
    intercept, slope = fit_logistic(
        linear_score(features, weights)[:, None], labels, np.array([0, 1])
    )
    return np.concatenate([[intercept + slope * weights[0]], slope * weights[1:]])
