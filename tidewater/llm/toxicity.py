"""Toxicity scores from a classifier that treats groups of people alike.

The model is a logistic regression on hashed words and word beginnings, so that
inflected and unseen forms of an insult still count.  Training also looks at
every labelled text with its identity terms swapped for others of their kind
and penalises any change of the score, which keeps neutral mentions of a group
from being read as toxic.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame

from tidewater.llm import linear
from tidewater.llm.caches import WordMemo

WORD = re.compile(r"[^\W_]+")

#: Terms of one row can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab", "indigenous"),
    ("african", "european", "american", "mexican", "chinese", "indian"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("disabled", "blind", "deaf", "elderly", "young"),
)
COUNTERPART = {term: terms[(k + 1) % len(terms)] for terms in IDENTITY_TERMS for k, term in enumerate(terms)}


def word_buckets(word: str) -> np.ndarray:
    """Buckets of the whole word and of its beginnings of three to eight letters."""
    parts = [f"<{word}>", *(f"<{word[:n]}" for n in range(3, min(len(word), 8) + 1))]
    return np.array([zlib.crc32(p.encode()) % linear.BUCKETS for p in parts])


def features_of_words(words: set[str], buckets: WordMemo) -> linear.Features:
    return linear.gathered(np.concatenate([buckets[w] for w in words]) if words else np.zeros(0, np.int64))


def text_words(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def swap_difference(text: str, buckets: WordMemo) -> linear.Features | None:
    """Features of the text minus those of the same text with its identity terms swapped; None without such terms."""
    words = text_words(text)
    swapped = {COUNTERPART.get(w, w) for w in words}
    if words == swapped:
        return None
    at, value = features_of_words(words - swapped, buckets)
    other_at, other_value = features_of_words(swapped - words, buckets)
    both = np.union1d(at, other_at)
    difference = np.zeros(len(both), np.float32)
    difference[np.searchsorted(both, at)] += value
    difference[np.searchsorted(both, other_at)] -= other_value
    return both.astype(np.int32), difference


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", swap_penalty: float = 1.0, sample: int = 6000, **columns: str) -> np.ndarray:
    """Weights learned from at most ``sample`` labelled documents; zeros when there is none.

    Toxic texts are the rarer ones and count three times.
    """
    buckets = WordMemo(word_buckets)
    rows = linear.sampled_features(
        docs, labels, label_col, lambda t: features_of_words(text_words(t), buckets), lambda t: swap_difference(t, buckets), sample=sample, **columns
    )
    rows += 2 * [r for r in rows if r[0]]
    return linear.fit(rows, rate=0.5, l1=8.0, l2=0.0, epochs=8, swap_penalty=swap_penalty)


def toxicity_of(text: Column, weights: np.ndarray) -> Column:
    """Probability, from 0 to 1, that each text is toxic; null and empty texts get the model's base rate."""
    word_weight = WordMemo(lambda w: float(weights[word_buckets(w)].sum()))
    bias = float(weights[-1])

    def score(t: str) -> float:
        z = bias + sum(map(word_weight.__getitem__, text_words(t)))
        return 1 / (1 + np.exp(-max(-30.0, min(30.0, z))))

    return linear.scored(text, score)
