"""Logistic calibration of a few measures, and bounded samples of labelled rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Logistic(NamedTuple):
    """Weights of standardised measures, the first for a constant."""

    weights: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of measures."""
        z = self.weights[0] + ((measures - self.mean) / self.spread) @ self.weights[1:]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_logistic(measures: np.ndarray, labels: np.ndarray, ridge: float = 1e-3, steps: int = 40) -> Logistic:
    """Fit by Newton steps with a small ridge, so that separable labels keep finite weights.

    With no rows every score is one half.
    """
    if not len(labels):
        n = measures.shape[1]
        return Logistic(np.zeros(n + 1), np.zeros(n), np.ones(n))
    mean, spread = measures.mean(axis=0), measures.std(axis=0) + 1e-12
    x = np.column_stack([np.ones(len(labels)), (measures - mean) / spread])
    w = np.zeros(x.shape[1])
    pull = ridge * len(labels)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (labels - p) - pull * w
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + pull * np.eye(len(w))
        w += np.linalg.solve(curve, slope)
    return Logistic(w, mean, spread)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Up to ``most`` labelled texts (text, label), chosen by a hash of doc_id; missing labels are left out."""
    chosen = (
        labels.filter(F.col(label).isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
