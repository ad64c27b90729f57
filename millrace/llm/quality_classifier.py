"""Document quality classification using regularised quadratic discriminant analysis (Friedman, JASA 1989).

Each class is modelled as a Gaussian over transformed document statistics. Prose is tightly clustered and
junk is widely dispersed around it, so outliers in any direction score low. The class moments are computed
in one aggregation over all labelled documents, and scoring is a column expression.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.columns import logistic, with_struct_fields
from millrace.llm.labels import join_labels

# Log and square root transforms stabilise the variance of counts and ratios. Additive smoothing pulls
# the ratios of short texts toward those of typical prose, so one unusual word cannot dominate the score.
FEATURES = (
    "ln(n_words + 5)",
    "ln((word_chars + 55) / (n_words + 10))",
    "ln((n_distinct_words + 10) / (n_words + 10))",
    "sqrt(n_symbols / (word_chars + 50))",
    "sqrt((n_capitals + 1) / (word_chars + 50))",
    "sqrt((word_chars - n_letters + 2) / (word_chars + 50))",
    "sqrt(n_stutters / (n_words + 10))",
    "sqrt(n_repeat_words / (n_words + 10))",
    "sqrt(n_dup_lines / (n_lines + 2))",
)

_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Gaussian:
    """The parameters of one class: log prior, mean and lower Cholesky factor of the covariance."""

    log_prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, values: Sequence[Column]) -> Column:
        """Return the log prior plus the log density, up to a constant shared by all classes."""
        whitening = np.linalg.inv(self.cholesky)
        centered = [value - mean for value, mean in zip(values, self.mean.tolist())]
        whitened = (
            sum(value * weight for value, weight in zip(centered, row[: i + 1]))
            for i, row in enumerate(whitening.tolist())
        )
        squared_distance = sum(F.pow(value, 2) for value in whitened)
        return (
            self.log_prior
            - float(np.log(self.cholesky.diagonal()).sum())
            - squared_distance / 2
        )


@dataclass(frozen=True)
class QualityClassifier:
    features: tuple[str, ...]
    junk: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        features: Sequence[str] = FEATURES,
        pooling: float = 0.75,
        shrinkage: float = 0.01,
    ) -> "QualityClassifier":
        """Fit on all labelled rows of the ``with_statistics`` output (1 is good, 0 is junk).

        Each class covariance is shrunk toward the pooled covariance by ``pooling``, then toward its own
        diagonal by ``shrinkage``. A class with no documents reuses the other class's mean and covariance, so
        scores depend only on the smoothed priors. With no labels, every score is 0.5. Rows are not deduplicated.
        """
        if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
            raise ValueError("pooling and shrinkage must lie between 0 and 1")
        counts, means, covariances = _compute_class_moments(
            join_labels(statistics, labels), features
        )
        pooled_cov = np.tensordot(counts, covariances, 1) / max(counts.sum(), 1)

        def fit_gaussian(label: int) -> Gaussian:
            blended_cov = (1 - pooling) * covariances[label] + pooling * pooled_cov
            shrunk_cov = (1 - shrinkage) * blended_cov + np.diag(
                shrinkage * blended_cov.diagonal() + _MIN_VARIANCE
            )
            prior = (counts[label] + 1) / (counts.sum() + 2)
            return Gaussian(
                math.log(prior), means[label], np.linalg.cholesky(shrunk_cov)
            )

        return cls(tuple(features), fit_gaussian(0), fit_gaussian(1))

    def score(self, statistics: DataFrame) -> DataFrame:
        """Add or overwrite ``score``, the probability that each document is good.

        Identical texts get identical scores. Null and empty texts are scored with all counts at zero.
        Scores stay between 0 and 1, even for extreme outliers.
        """
        feature_names = [f"x{i}" for i in range(len(self.features))]

        def predict_probability(features: Column) -> Column:
            values = [features[name] for name in feature_names]
            return logistic(
                self.good.log_density(values) - self.junk.log_density(values)
            )

        features = F.struct(
            *(
                F.expr(sql).alias(name)
                for sql, name in zip(self.features, feature_names)
            )
        )
        return with_struct_fields(statistics, features, score=predict_probability)


def _compute_class_moments(
    examples: DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the counts, means and covariances of classes 0 and 1."""
    n_features = len(features)
    names = [f"x{i}" for i in range(n_features)]
    rows, columns = np.triu_indices(n_features)
    means_sql = ", ".join(f"avg({name})" for name in names)
    products_sql = ", ".join(
        f"avg({names[i]} * {names[j]})" for i, j in zip(rows, columns)
    )
    class_stats = (
        examples.select(
            "label",
            *(
                F.expr(sql).cast("double").alias(name)
                for sql, name in zip(features, names)
            ),
        )
        .groupBy("label")
        .agg(
            F.count("*"),
            F.expr(f"array({means_sql})"),
            F.expr(f"array({products_sql})"),
        )
        .collect()
    )
    counts = np.zeros(2)
    means = np.zeros((2, n_features))
    second_moments = np.zeros((2, n_features, n_features))
    for label, count, mean, mean_products in class_stats:
        counts[label] = count
        for target_label in (label,) if len(class_stats) == 2 else (0, 1):
            means[target_label] = mean
            second_moments[target_label, rows, columns] = second_moments[
                target_label, columns, rows
            ] = mean_products
    return counts, means, second_moments - means[:, :, None] * means[:, None, :]
