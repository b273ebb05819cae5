"""Linear text classifiers: fitted with Spark ML on a bounded sample of labelled rows, applied in Arrow batches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Linear:
    """Weights and intercepts, one row for each class."""

    weights: np.ndarray
    intercepts: np.ndarray

    def posteriors(self, features: np.ndarray) -> np.ndarray:
        """The probability of each class (columns) for each row of features."""
        logits = features @ self.weights.T + self.intercepts
        shares = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
        return shares / shares.sum(axis=1, keepdims=True)


def sample(labelled: DataFrame, most: int) -> DataFrame:
    """At most `most` rows of `labelled(doc_id, ...)`, always the same ones, whatever their order."""
    return labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def fit(examples: DataFrame, classes: int, width: int, penalty: float = 1e-3) -> Linear:
    """Fit `examples(features array<double>, class int)`. Classes without examples get an improbable intercept.

    With one class or none in the examples, every row gets that class, or all classes alike.
    """
    seen = sorted(r[0] for r in examples.select("class").distinct().collect())
    weights, intercepts = np.zeros((classes, width)), np.full(classes, -30.0 if seen else 0.0)
    intercepts[seen] = 0
    if len(seen) > 1:
        place = F.array_position(F.array(*map(F.lit, seen)), F.col("class")) - 1
        data = examples.select(array_to_vector("features").alias("features"), place.cast("double").alias("label"))
        model = LogisticRegression(family="multinomial", regParam=penalty, maxIter=50).fit(data)
        weights[seen], intercepts[seen] = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    return Linear(weights, intercepts)
