"""Multinomial logistic regression on the same terms as naive Bayes, as an alternative model."""

import warnings
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_repeat, col, lit, size, sort_array

from tonemill.functions.labels import LABELS, decode_label
from tonemill.functions.vectors import sparse_vector
from tonemill.models.classifier import Classifier, ScoreRule
from tonemill.models.features import Featurizer
from tonemill.models.weights import TableSize
from tonemill.sources.scratch import temporary

# Each optimizer iteration transfers all coefficients to and from every task, so use fewer hash
# buckets than naive Bayes does.
_DEFAULT_BUCKETS = 1 << 16


class ConvergenceWarning(UserWarning):
    """Training reached the iteration limit before converging."""


def fit_logistic(
    examples: DataFrame,
    featurizer: Featurizer,
    l2_penalty: float = 2.0,
    tolerance: float = 1e-5,
    max_steps: int = 5_000,
) -> Classifier:
    """Fit a logistic regression on binary hashed features and return a standard ``Classifier``.

    ``l2_penalty`` is relative to the summed loss, so its effect shrinks as the training set grows.
    Training stops when the loss changes by less than ``tolerance``. If it reaches ``max_steps``
    iterations first, it stops and emits a ``ConvergenceWarning``.
    """
    featurizer = replace(
        featurizer, buckets=featurizer.buckets or _DEFAULT_BUCKETS, binary=True
    )
    indices_df = examples.select(
        "label", sort_array(featurizer.features(col("text"))).alias("at")
    )
    vector = sparse_vector(
        featurizer.buckets, col("at"), array_repeat(lit(1), size("at"))
    )
    with temporary(indices_df.select("label", vector.alias("features"))) as vectors_df:
        weights, bias = _optimize(
            vectors_df, featurizer.buckets, l2_penalty, tolerance, max_steps
        )

    nonzero_ids = np.flatnonzero(weights.any(axis=1)).astype("int32")
    columns = {"feature": nonzero_ids} | {
        f"w{label}": weights[nonzero_ids, label] for label in LABELS
    }
    weights_df = examples.sparkSession.createDataFrame(pa.table(columns)).select(
        "feature",
        array(*[f"w{label}" for label in LABELS]).alias("weights"),
        lit(1).alias("seen"),
    )
    params = ScoreRule([bias.get(label) for label in LABELS])
    return Classifier(
        featurizer, weights_df, TableSize(len(nonzero_ids), nonzero_ids.nbytes), params
    )


def _optimize(
    vectors_df: DataFrame,
    n_features: int,
    l2_penalty: float,
    tolerance: float,
    max_steps: int,
) -> tuple[np.ndarray, dict[int, float]]:
    """Fit and return the feature-by-label weight matrix and the bias of each observed label."""
    class_counts = dict(sorted(vectors_df.groupBy("label").count().collect()))
    labels = list(class_counts)
    weights = np.zeros((n_features, len(LABELS)))
    if len(labels) < 2:
        return weights, dict.fromkeys(labels, 0.0)

    # Spark expects contiguous class indices, so reindex the labels that are present.
    class_index = decode_label(
        col("label"), {label: i for i, label in enumerate(labels)}
    )
    model = LogisticRegression(
        family="multinomial",
        regParam=l2_penalty / sum(class_counts.values()),
        standardization=False,
        tol=tolerance,
        maxIter=max_steps,
    ).fit(vectors_df.withColumn("label", class_index))
    if model.summary.totalIterations >= max_steps:
        message = f"The logistic regression had not converged after {max_steps} steps"
        warnings.warn(message, ConvergenceWarning, stacklevel=3)
    weights[:, labels] = model.coefficientMatrix.toArray().T
    return weights, dict(zip(labels, model.interceptVector.toArray().tolist()))
