"""Sparse logistic regression on hashed features, trained with follow-the-regularised-leader updates.

Features are computed inside Spark tasks.  Only those of a bounded sample of
labelled rows reach the driver, where the weights are fitted; the weight
vector has a fixed length, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.samples import spread_sample

#: Weights by hash value; the last one is the bias.
BUCKETS = 1 << 18

#: Bucket numbers in rising order and the feature's value in each.
Features = tuple[np.ndarray, np.ndarray]

FEATURE_SCHEMA = "label int, at binary, value binary, swap_at binary, swap_value binary"


def gathered(buckets: np.ndarray) -> Features:
    """Each bucket once, with the number of times that it came up."""
    at, n = np.unique(buckets, return_counts=True)
    return at.astype(np.int32), n.astype(np.float32)


def probability(weights: np.ndarray, features: Features) -> float:
    z = float(weights[features[0]] @ features[1]) + float(weights[-1])
    return 1 / (1 + exp(-max(-30.0, min(30.0, z))))


class Leader:
    """Follow-the-regularised-leader state: per-coordinate rates, with L1 and L2 penalties."""

    def __init__(self, rate: float, l1: float, l2: float) -> None:
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.pull, self.squares = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[at]
        free = np.maximum(np.abs(pull) - self.l1, 0)
        return -np.sign(pull) * free / ((1 + np.sqrt(self.squares[at])) / self.rate + self.l2)

    def update(self, at: np.ndarray, gradient: np.ndarray, weights: np.ndarray) -> None:
        before = self.squares[at]
        after = before + gradient * gradient
        self.pull[at] += gradient - (np.sqrt(after) - np.sqrt(before)) / self.rate * weights
        self.squares[at] = after


def fit(rows: list[tuple[int, Features, Features | None]], rate: float, l1: float, l2: float, epochs: int, swap_penalty: float = 0.0) -> np.ndarray:
    """Weights from (label, features, swap) rows.

    ``swap`` holds a row's features minus those of its counterpart, a text that
    should score alike.  Half the squared difference of the two logits, times
    ``swap_penalty``, is added to the row's loss.
    """
    leader, order = Leader(rate, l1, l2), np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            label, (at, value), swap = rows[k]
            at, value = np.append(at, BUCKETS), np.append(value, 1.0)
            w = leader.weights(at)
            p = 1 / (1 + exp(-max(-30.0, min(30.0, float(w @ value)))))
            leader.update(at, (p - label) * value, w)
            if swap and swap_penalty:
                at, value = swap
                w = leader.weights(at)
                leader.update(at, swap_penalty * float(w @ value) * value, w)
    return leader.weights().astype(np.float32)


def sampled_features(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    features: Callable[[str], Features],
    swap: Callable[[str], Features | None] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample: int = 6000,
) -> list[tuple[int, Features, Features | None]]:
    """Features of at most ``sample`` labelled identifiers, for ``fit``.

    An identifier with several labels takes the largest one; null labels and
    null identifiers are left out.  The sampled labels are few and fixed in
    number, so they are broadcast to the documents.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    chosen = spread_sample(known.groupBy("id").agg(F.max("label").alias("label")), "id", sample, known.count())
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for label, text in zip(batch["label"], batch["text"]):
                at, value = features(text)
                other = swap(text) if swap else None
                rows.append((label, at.tobytes(), value.tobytes(), *((x.tobytes() for x in other) if other else (None, None))))
            yield pd.DataFrame(rows, columns=["label", "at", "value", "swap_at", "swap_value"])

    joined = texts.join(F.broadcast(chosen), "id").select("id", "label", "text")
    found = joined.mapInPandas(featurise, FEATURE_SCHEMA).toPandas()
    found = found.sort_values(["label", "at", "value"], ignore_index=True)

    def read(at: bytes, value: bytes) -> Features:
        return np.frombuffer(at, np.int32), np.frombuffer(value, np.float32)

    return [(r.label, read(r.at, r.value), read(r.swap_at, r.swap_value) if r.swap_at else None) for r in found.itertuples()]


def scored(text: Column, score: Callable[[str], float]) -> Column:
    """``score`` of every text, a null text counting as empty; runs on Arrow batches."""

    @F.pandas_udf("double")
    def score_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([score(t) for t in texts], dtype="float64")

    return score_texts(F.coalesce(text, F.lit("")))
