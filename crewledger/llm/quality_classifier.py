"""Score document quality with regularized quadratic discriminant analysis (QDA) over text statistics.

Each class is modeled as a Gaussian. Fitting requires only sums, so a single aggregation covers every
labeled document, and the model has only a few hundred parameters.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, xxhash64

from crewledger.llm.batches import to_matrix
from crewledger.llm.text_statistics import BASELINE_RATIOS, text_statistics
from crewledger.operators.bloom import BloomFilter
from crewledger.operators.keyed import lookup

# Keeps the covariance matrix invertible when all examples are identical.
_MIN_VARIANCE = 1e-6


class Gaussian(NamedTuple):
    """The fitted Gaussian distribution of one class.

    `whitener` is the inverse of the covariance's Cholesky factor, and `log_weight` is the log prior
    minus half the covariance's log determinant.
    """

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the prior-weighted log density, up to a constant shared by all classes."""
        return (
            self.log_weight
            - np.square((features - self.mean) @ self.whitener.T).sum(axis=1) / 2
        )


class DiscriminantModel(NamedTuple):
    """A binary classifier with one Gaussian per label: 0 (`poor`) and 1 (`good`)."""

    poor: Gaussian
    good: Gaussian

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of the feature matrix."""
        return np.exp(
            -np.logaddexp(
                0, self.poor.log_density(features) - self.good.log_density(features)
            )
        )

    def score(self, features_col: Column | str) -> Column:
        """Return the probability of label 1 for a column of feature vectors, or 0 where it is null."""

        @arrow_udf("double")
        def probability(features: pa.Array) -> pa.Array:
            scores = np.zeros(len(features))
            if features.null_count < len(features):
                scores[np.asarray(features.is_valid())] = self.probabilities(
                    to_matrix(features.drop_null())
                )
            return pa.array(scores)

        return probability(features_col)


class ClassMoments(NamedTuple):
    """The sample count, mean and covariance of one class."""

    size: int
    mean: np.ndarray
    covariance: np.ndarray


def _compute_class_moments(
    examples_df: DataFrame, n_features: int
) -> dict[int, ClassMoments]:
    pairs = list(itertools.combinations_with_replacement(range(n_features), 2))
    mean_exprs = [f"avg(statistics[{i}])" for i in range(n_features)]
    product_exprs = [f"avg(statistics[{i}] * statistics[{j}])" for i, j in pairs]
    aggregates = [
        expr(f"array({', '.join(exprs)})") for exprs in (mean_exprs, product_exprs)
    ]
    moments = {}
    class_stats_df = (
        examples_df.groupBy("label")
        .agg(count("statistics").alias("size"), *aggregates)
        .filter("size > 0")
    )
    for label, size, mean, upper_triangle in class_stats_df.collect():
        second_moment = np.zeros((n_features, n_features))
        second_moment[np.triu_indices(n_features)] = upper_triangle
        moments[label] = ClassMoments(
            size,
            np.array(mean),
            second_moment + np.triu(second_moment, 1).T - np.outer(mean, mean),
        )
    return moments


def _fit_regularized_gaussians(
    class_moments: Sequence[ClassMoments], pooling: float, shrinkage: float
) -> list[Gaussian]:
    """Fit Gaussians with Friedman's regularization: shrink towards the pooled covariance, then a scaled identity."""
    pooled_cov = np.average(
        [m.covariance for m in class_moments],
        axis=0,
        weights=[m.size for m in class_moments],
    )
    gaussians = []
    for size, mean, covariance in class_moments:
        blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
        scaled_identity = (
            shrinkage * blended_cov.diagonal().mean() + _MIN_VARIANCE
        ) * np.eye(len(mean))
        cholesky_factor = np.linalg.cholesky(
            (1 - shrinkage) * blended_cov + scaled_identity
        )
        gaussians.append(
            Gaussian(
                mean,
                np.linalg.inv(cholesky_factor),
                np.log(size) - np.log(cholesky_factor.diagonal()).sum(),
            )
        )
    return gaussians


def fit_discriminant(
    features_df: DataFrame,
    labels_df: DataFrame,
    pooling: float = 0.7,
    shrinkage: float = 0.3,
) -> DiscriminantModel:
    """Fit the model on all rows of `doc_id` and `statistics` that have a `quality` of 0 or 1 in `labels_df`.

    `pooling` shrinks each class's covariance towards the pooled covariance, and `shrinkage` towards a
    scaled identity matrix. Other labels, null ids and null statistics are ignored, and an id with both
    labels counts as 0. If either class has no examples, every text containing a letter gets the same
    score: the proportion of label 1 with add-one (Laplace) smoothing.
    """
    n_features = len(BASELINE_RATIOS)
    label = F.min("quality").cast("int").alias("label")
    labels_df = labels_df.filter(col("quality").isin(0, 1)).groupBy("doc_id").agg(label)
    moments = _compute_class_moments(
        lookup(
            features_df.select("doc_id", "statistics"), labels_df, "doc_id", "inner"
        ),
        n_features,
    )
    if len(moments) == 2:
        return DiscriminantModel(
            *_fit_regularized_gaussians([moments[0], moments[1]], pooling, shrinkage)
        )
    class_sizes = [moments[label].size if label in moments else 0 for label in (0, 1)]
    return DiscriminantModel(
        *(
            Gaussian(np.zeros(n_features), np.eye(n_features), np.log(size + 1))
            for size in class_sizes
        )
    )


def extract_features(docs_df: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the `statistics` of its full text, which are the model's only features."""
    return docs_df.select("doc_id", text_statistics("text").alias("statistics"))


def fit_on_texts(docs_df: DataFrame, labels_df: DataFrame) -> DiscriminantModel:
    """Fit the same model as `fit_discriminant`, skipping feature extraction for nearly all unlabeled documents.

    Documents are prefiltered with a Bloom filter of the labeled ids, so no text is shuffled.
    """
    key = xxhash64(col("doc_id").cast("string"))
    prefiltered_df = BloomFilter.of(labels_df, key, labels_df.count()).hits(
        docs_df.select("doc_id", "text"), key
    )
    return fit_discriminant(extract_features(prefiltered_df), labels_df)


def score_quality(docs_df: DataFrame, model: DiscriminantModel) -> DataFrame:
    """Set a `score` column between 0 and 1, preserving all rows and other columns.

    The score depends only on `text`. Texts that are null, empty or contain no letters score 0.
    """
    return docs_df.withColumn("score", model.score(text_statistics("text")))
