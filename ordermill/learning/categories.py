"""Predict a product's category from its name.

Frequent names are classified by their observed category counts. Rare or unseen names back off to naive
Bayes over their words, trained on distinct names. The model is stored as two count-based DataFrames, so
it scales with the catalog and never has to fit on one machine.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    avg,
    col,
    count_if,
    exp,
    explode,
    get,
    lit,
    log,
    split,
    transform,
    zeroifnull,
)

from ordermill.functions.text import normalize_text, has_text
from ordermill.operators.lookup import lookup
from ordermill.scratch import materialize
from ordermill.vocabulary import CATEGORIES

# Pseudocounts that smooth each word towards the class priors, and each name towards its word-based prediction.
_WORD_SMOOTHING = 1.0
_NAME_SMOOTHING = 1.0


def _explode_words(name: str) -> Column:
    return explode(array_distinct(split(name, " +"))).alias("word")


@dataclass(frozen=True)
class CategoryModel:
    """Product category classifier. Array columns hold one value per category, in the order of ``categories``."""

    categories: Sequence[str]
    priors: Sequence[float]
    rows_by_name: DataFrame
    evidence_by_word: DataFrame

    @classmethod
    def fit(cls, orders: DataFrame, categories: Sequence[str] = CATEGORIES) -> Self:
        """Fit the model on rows that have a product name and a category exactly matching one of ``categories``."""
        indices = range(len(categories))
        category = col("product_category")
        rows_by_name = materialize(
            orders.where(has_text("product_name") & category.isin(*categories))
            .groupBy(normalize_text("product_name").alias("name"))
            .agg(
                array(*(count_if(category == label) for label in categories)).alias(
                    "rows"
                ),
                F.count("*").alias("total"),
            )
        )
        # Weight distinct names equally so that one best-seller doesn't make its brand look highly predictive.
        weighted_counts = [F.sum(col("rows")[i] / col("total")) for i in indices]
        smoothed_counts = [
            (count or 0) + 1 for count in rows_by_name.agg(*weighted_counts).first()
        ]
        priors = [count / sum(smoothed_counts) for count in smoothed_counts]
        evidence = [
            log(weighted_counts[i] / priors[i] + _WORD_SMOOTHING) for i in indices
        ]
        evidence_by_word = (
            rows_by_name.select("*", _explode_words("name"))
            .groupBy("word")
            .agg(array(*evidence).alias("evidence"))
        )
        return cls(categories, priors, rows_by_name, materialize(evidence_by_word))

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_category`` and its probability, ``confidence``, to rows that have a product name."""
        indices = range(len(self.categories))
        normalized_df = orders.withColumn("name", normalize_text("product_name"))
        words_df = lookup(
            normalized_df.select("name")
            .distinct()
            .select("name", _explode_words("name")),
            self.evidence_by_word,
            ["word"],
        )
        log_odds = [
            log(lit(self.priors[i])) + zeroifnull(F.sum(col("evidence")[i]))
            for i in indices
        ]
        odds = transform("log_odds", lambda value: exp(value - array_max("log_odds")))
        weights = [
            zeroifnull(col("rows")[i])
            + _NAME_SMOOTHING * col("odds")[i] / sum(col("odds")[j] for j in indices)
            for i in indices
        ]
        max_weight = array_max("weights")
        predictions = (
            words_df.groupBy("name")
            .agg(array(*log_odds).alias("log_odds"))
            .select("name", odds.alias("odds"))
            .join(self.rows_by_name, "name", "left")
            .select("name", array(*weights).alias("weights"))
            .select(
                "name",
                get(
                    lit(list(self.categories)),
                    array_position("weights", max_weight).cast("int") - 1,
                ),
                max_weight / sum(col("weights")[i] for i in indices),
            )
            .toDF("name", "predicted_category", "confidence")
        )
        return lookup(normalized_df, materialize(predictions), ["name"]).drop("name")

    def accuracy(self, predictions: DataFrame) -> float | None:
        """Return the accuracy on rows labeled with a known category, or ``None`` if there are none."""
        labeled_df = predictions.where(col("product_category").isin(*self.categories))
        return labeled_df.agg(
            avg((col("product_category") == col("predicted_category")).cast("int"))
        ).first()[0]
