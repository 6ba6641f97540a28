"""Text quality from a logistic regression on hashed word n-grams.

Words and runs of signs are the tokens.  A token that repeats its predecessor,
and a word written in capitals, are read as marks of their own, so that
stuttering and shouted text is recognised whatever its words are.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame

from tidewater.llm import linear
from tidewater.llm.caches import WordMemo

TOKEN = re.compile(r"[^\W_]+|[^\w\s]+|_+")


def token_hash(token: str) -> int:
    return zlib.crc32(b" capitals" if len(token) > 1 and token.isupper() else token.lower().encode())


REPEATED = token_hash(" repeated")


def ngram_features(text: str, hashes: WordMemo) -> linear.Features:
    """Counts of hashed single tokens and pairs, scaled to unit length."""
    tokens = TOKEN.findall(text)
    h = np.fromiter(map(hashes.__getitem__, tokens), np.uint64, len(tokens))
    h[1:][h[1:] == h[:-1]] = REPEATED
    pairs = (h[:-1] * np.uint64(0x9E3779B1) + h[1:]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
    at, value = linear.gathered(np.concatenate([h, pairs]) % np.uint64(linear.BUCKETS))
    return at, value / max(float(np.sqrt(value @ value)), 1.0)


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", sample: int = 6000, **columns: str) -> np.ndarray:
    """Weights learned from at most ``sample`` labelled documents; zeros when there is none."""
    hashes = WordMemo(token_hash)
    rows = linear.sampled_features(docs, labels, label_col, lambda t: ngram_features(t, hashes), sample=sample, **columns)
    return linear.fit(rows, rate=0.3, l1=0.1, l2=1.0, epochs=4)


def quality_of(text: Column, weights: np.ndarray) -> Column:
    """Probability, from 0 to 1, that each text is of good quality; null and empty texts get the model's base rate."""
    hashes = WordMemo(token_hash)
    return linear.scored(text, lambda t: linear.probability(weights, ngram_features(t, hashes)))
