"""Labelled training samples and the calibration of a score to a probability."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adscore.llm.grouping import stored


def held_out(id_column: str = "doc_id") -> Column:
    """The fifth of all ids that no model is trained on."""
    return F.crc32(F.encode(F.col(id_column).cast("string"), "UTF-8")) % 5 == 0


def training_sample(documents: DataFrame, labels: DataFrame, label: str, most: int,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, text, label) of about ``most`` labelled documents outside the held-out
    part, or of all if there are fewer. The choice depends on the ids alone. Null
    texts are empty; rows without a 0 or 1 as label are left out."""
    known = (labels.where(~held_out(id_column) & F.col(label).isin(0, 1))
             .select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")).distinct())
    share = min(1.0, most / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return stored(texts.join(known, "id"), "training-sample")


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Weights (the last one constant) of a logistic model, by Newton's method. The
    penalty keeps them finite where the labels are separable or all alike."""
    x = np.column_stack([features, np.ones(len(labels))])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - penalty * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(x.shape[1]), slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights
