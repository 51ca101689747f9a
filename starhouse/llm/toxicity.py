"""Toxic text classifier: averaged subword embeddings under a linear softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.ngrams import Bags, average
from starhouse.llm.shared import held_out

SIZES, BITS = (4,), 18
#: Labelled documents that a model is fitted on, at most.
SAMPLE = 4000


@dataclass
class ToxicityModel:
    """The trained network, folded: the softmax of an average is linear, so one number per subword bucket says it all."""

    weight: np.ndarray
    bias: float

    def score(self, texts: pd.Series) -> np.ndarray:
        """The probability of label 1 for each text, from all of it; an empty text scores what the bias says."""
        return 1 / (1 + np.exp(-np.clip(average(texts.tolist(), self.weight, SIZES)[:, 0] + self.bias, -30, 30)))


def train(texts: list[str | None], labels: np.ndarray, dim: int = 4, steps: int = 100, rate: float = 1.0,
          momentum: float = 0.9, seed: int = 0) -> ToxicityModel:
    """Fit subword embeddings and the softmax layer jointly by gradient descent on the whole sample.

    Both classes weigh the same. Plain descent moves a subword by what all
    documents agree on, so rare ones stay near zero instead of being learned by
    heart. With one class only, the model predicts it everywhere; without any
    labels, it predicts 0.
    """
    labels = np.asarray(labels, dtype=np.float64)
    table = np.zeros((1, 1 << BITS), dtype=np.float32)
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel(table, 3.0 if len(labels) and labels[0] else -3.0)
    bags = Bags(texts, SIZES, BITS)
    # An average over many subwords is short; scaled to a typical length of one, the same rate suits any texts.
    scale = 1 / np.sqrt(np.mean(np.add.reduceat(bags.share**2, bags.rows)))
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.1, (len(bags.features), dim)), rng.normal(0, 0.5, (dim, 2)), np.zeros(2)]
    speed = [np.zeros_like(p) for p in params]
    target = np.stack([1 - labels, labels], axis=1)
    weight = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())[:, None]
    for _ in range(steps):
        embedding, layer, bias = params
        hidden = bags.times(embedding) * scale
        logits = hidden @ layer + bias
        prob = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (prob / prob.sum(axis=1, keepdims=True) - target) * weight
        grads = [bags.transposed_times(error @ layer.T) * scale, hidden.T @ error, error.sum(axis=0)]
        for p, g, v in zip(params, grads, speed, strict=True):
            v *= momentum
            v -= rate * g
            p += v
    embedding, layer, bias = params
    table[0, bags.features] = embedding @ (layer[:, 1] - layer[:, 0]) * scale
    return ToxicityModel(table, float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, folds: int = 5, sample: int = SAMPLE) -> ToxicityModel:
    """Train on a random sample of the labelled documents that are not held out; only its texts reach the driver.

    Null labels and null ids are skipped. A label given twice counts once, as toxic if either says so.
    """
    chosen = (
        labels.where(F.col("toxic").isNotNull() & ~held_out(folds, 0)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy(F.xxhash64("doc_id", "text")).limit(sample).select("text", "toxic").toPandas())
    return train(rows["text"].tolist(), rows["toxic"].to_numpy())


def with_score(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """`docs` with the probability that each text is toxic; null texts score like empty ones. A column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxic(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts))

    return docs.withColumn(name, toxic(docs["text"]))
