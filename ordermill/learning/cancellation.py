"""Predict order cancellations with logistic regression on features available at order time."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    floor,
    from_json,
    greatest,
    isnull,
    lit,
    log1p,
    pmod,
    rint,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from ordermill.functions.orders import is_cancelled
from ordermill.scratch import materialize

_CATEGORICAL_COLUMNS = ["product_category", "region"]

# Hash buckets per categorical column. Feature hashing bounds the model size without dropping any values.
_NUM_HASH_BUCKETS = 2**16
# L2 regularization strength, expressed as an equivalent number of training rows.
_L2_PENALTY = 10.0
_NUM_RISK_BINS = 10_000


def _numeric_features() -> list[Column]:
    """Return log quantity and log price, rounded to 0.1 to reduce cardinality, plus their null indicators."""
    columns = ("quantity", "price")
    log_features = [
        rint(10 * log1p(greatest(col(name), lit(0)))) / 10 for name in columns
    ]
    return [*log_features, *(isnull(name).cast("double") for name in columns)]


def _hash_bucket(name: str) -> Column:
    return pmod(xxhash64(name), lit(_NUM_HASH_BUCKETS)).cast("string")


@dataclass(frozen=True)
class CancellationModel:
    """Log-odds model with an intercept, a slope per numeric feature and an effect per categorical hash bucket."""

    intercept: float
    slopes: Sequence[float]
    effects: Mapping[str, Mapping[str, float]]

    @classmethod
    def fit(cls, orders: DataFrame) -> Self:
        """Fit the model on order counts aggregated by features and label, so the orders are scanned only once.

        Every category and region gets a coefficient, and those with fewer rows are shrunk further towards zero.
        Unless both classes are present, fall back to a constant, smoothed cancellation rate.
        """
        features = [
            *(_hash_bucket(name).alias(name) for name in _CATEGORICAL_COLUMNS),
            array(*_numeric_features()).alias("sizes"),
        ]
        label = is_cancelled().cast("double").alias("label")
        training_df = materialize(
            orders.groupBy(*features, label).count().hint("rebalance")
        )
        label_counts = dict(training_df.groupBy("label").agg(F.sum("count")).collect())
        if len(label_counts) < 2:
            return cls(
                math.log(
                    (label_counts.get(1.0, 0) + 1) / (label_counts.get(0.0, 0) + 1)
                ),
                [],
                {},
            )

        index_cols, one_hot_cols = (
            [f"{name}_{suffix}" for name in _CATEGORICAL_COLUMNS]
            for suffix in ("index", "switches")
        )
        reg_param = _L2_PENALTY / sum(label_counts.values())
        stages = [
            StringIndexer(inputCols=_CATEGORICAL_COLUMNS, outputCols=index_cols),
            OneHotEncoder(
                inputCols=index_cols, outputCols=one_hot_cols, dropLast=False
            ),
            VectorAssembler(inputCols=[*one_hot_cols, "sizes"], outputCol="features"),
            LogisticRegression(
                weightCol="count", regParam=reg_param, standardization=False, tol=1e-4
            ),
        ]
        indexer, *_, lr_model = (
            Pipeline(stages=stages)
            .fit(training_df.withColumn("sizes", array_to_vector("sizes")))
            .stages
        )
        coefficients = iter(lr_model.coefficients.toArray().tolist())
        effects = {
            name: {bucket: next(coefficients) for bucket in buckets}
            for name, buckets in zip(
                _CATEGORICAL_COLUMNS, indexer.labelsArray, strict=True
            )
        }
        return cls(lr_model.intercept, list(coefficients), effects)

    def risk(self) -> Column:
        """Return the predicted cancellation probability, which is never null. The status column is not used."""
        terms = [
            slope * feature
            for slope, feature in zip(self.slopes, _numeric_features(), strict=False)
        ]
        for name, effects in self.effects.items():
            effects_map = from_json(lit(json.dumps(effects)), "map<string,double>")
            terms.append(zeroifnull(try_element_at(effects_map, _hash_bucket(name))))
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def compute_roc_auc(predictions: DataFrame) -> float | None:
    """Compute the area under the ROC curve for the ``risk`` score against the ``cancelled`` label.

    Uses a histogram of at most 10,001 risk bins. Returns ``None`` unless both classes are present.
    """
    histogram = predictions.groupBy(floor(col("risk") * _NUM_RISK_BINS)).agg(
        count_if("cancelled"), count_if(~col("cancelled"))
    )
    concordant_pairs = positives = negatives = 0
    for _, bin_positives, bin_negatives in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
