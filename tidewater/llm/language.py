"""Language identification by a small bidirectional recurrent network over bytes.

Two gated recurrent units read a window of UTF-8 bytes, one from each end.  At
every byte their joined states give a probability for each language; a text's
probabilities are the mean over all of its bytes.  The network is trained in
numpy by backpropagation through time on a bounded sample of labelled windows
and then scores whole texts, window by window, inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.evaluation import with_computed
from tidewater.llm.samples import spread_sample

UNDETERMINED = "und"
WINDOW = 96
WINDOWS_AT_ONCE = 2048


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place: 1 / (1 + exp(-x)), written with tanh so that large values do not overflow."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


@dataclass
class Reader:
    """One gated recurrent unit.

    Arrays run over (unit, window), so that each gate is one contiguous block.
    Rows of the weights hold the update, reset and candidate gates in turn.
    """

    inputs: np.ndarray  # (256, 3 * width): the input term of every gate, by byte
    states: np.ndarray  # (3 * width, width)

    def read(self, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (time, unit, window) for byte windows (time, window); ``keep`` collects gates for training."""
        width = self.states.shape[1]
        h = np.zeros((width, steps.shape[1]), self.states.dtype)
        out = np.empty((len(steps), *h.shape), h.dtype)
        for t, byte in enumerate(steps):
            x = self.inputs.take(byte, axis=0).T
            s = self.states @ h
            gates, candidate = s[: 2 * width], s[2 * width :]
            gates += x[: 2 * width]
            update, reset = _sigmoid(gates)[:width], gates[width:]
            recalled = candidate.copy() if keep is not None else None
            candidate *= reset
            candidate += x[2 * width :]
            np.tanh(candidate, out=candidate)
            if keep is not None:
                keep.append((h, update, reset, candidate, recalled))
            h = np.subtract(h, candidate, out=out[t])
            h *= update
            h += candidate
        return out

    def back(self, steps: np.ndarray, kept: list, grad_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of ``inputs`` and ``states``, given those of the states after each step."""
        g_states = np.zeros_like(self.states)
        g_gates = np.empty((len(steps), len(self.states), steps.shape[1]), self.states.dtype)
        carried = 0
        for t in range(len(steps) - 1, -1, -1):
            h, update, reset, candidate, recalled = kept[t]
            g = grad_out[t] + carried
            g_candidate = g * (1 - update) * (1 - candidate * candidate)
            g_update = g * (h - candidate) * update * (1 - update)
            g_reset = g_candidate * recalled * reset * (1 - reset)
            np.concatenate([g_update, g_reset, g_candidate], out=g_gates[t])
            g_s = np.concatenate([g_update, g_reset, g_candidate * reset])
            g_states += g_s @ h.T
            carried = g * update + self.states.T @ g_s
        flat = steps.ravel()
        g_inputs = np.stack([np.bincount(flat, g_gates[:, k].ravel(), 256) for k in range(len(self.states))], axis=1)
        return g_inputs.astype(self.inputs.dtype), g_states


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Reader
    backward: Reader
    out: np.ndarray  # (languages, 2 * width + 1); the last column is the bias

    def joined_states(self, steps: np.ndarray, keep: tuple[list, list] = (None, None)) -> np.ndarray:
        """Both readers' states at every byte, and a constant 1 for the bias: (time, 2 * width + 1, window)."""
        behind = self.forward.read(steps, keep[0])
        ahead = self.backward.read(steps[::-1], keep[1])[::-1]
        return np.concatenate([behind, ahead, np.ones((len(steps), 1, steps.shape[1]), behind.dtype)], axis=1)

    def position_probabilities(self, joined: np.ndarray) -> np.ndarray:
        """(time, language, window): the languages' probabilities at every byte."""
        z = self.out @ joined
        z -= z.max(axis=1, keepdims=True)
        np.exp(z, out=z)
        z /= z.sum(axis=1, keepdims=True)
        return z

    def document_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """(text, language): means over all bytes of each text; zeros for an empty text."""
        total = np.zeros((len(texts), len(self.languages)))
        rows, owners, used = [], [], []

        def flush() -> None:
            steps = np.ascontiguousarray(np.frombuffer(b"".join(rows), np.uint8).reshape(-1, WINDOW).T)
            p = self.position_probabilities(self.joined_states(steps))
            p *= (np.arange(WINDOW)[:, None] < np.array(used))[:, None]
            for k, sums in enumerate(p.sum(axis=0)):
                total[:, k] += np.bincount(owners, sums, len(texts))
            rows.clear(), owners.clear(), used.clear()

        for i, text in enumerate(texts):
            for at in range(0, len(text), WINDOW):
                part = text[at : at + WINDOW]
                rows.append(part.ljust(WINDOW, b"\n")), owners.append(i), used.append(len(part))
                if len(rows) == WINDOWS_AT_ONCE:
                    flush()
        if rows:
            flush()
        return total / np.maximum([[len(t)] for t in texts], 1) if texts else total


def fit(windows: list[bytes], labels: list[str], width: int = 6, steps: int = 300, batch: int = 256, rate: float = 0.02) -> LanguageModel:
    """Train on byte windows by backpropagation through time with Adam; every byte of a window carries its label."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(11)
    data = np.frombuffer(b"".join(w[:WINDOW].ljust(WINDOW, b"\n") for w in windows), np.uint8).reshape(-1, WINDOW)
    used = np.array([min(len(w), WINDOW) for w in windows])
    target = np.searchsorted(languages, labels)
    weight = 1 / np.sqrt(np.bincount(target) / len(target) * len(languages))[target]

    def normal(*shape: int, scale: float) -> np.ndarray:
        return (rng.standard_normal(shape) * scale).astype(np.float32)

    readers = [Reader(normal(256, 3 * width, scale=0.3), normal(3 * width, width, scale=width**-0.5)) for _ in range(2)]
    model = LanguageModel(languages, *readers, normal(len(languages), 2 * width + 1, scale=0.3))
    params = [readers[0].inputs, readers[0].states, readers[1].inputs, readers[1].states, model.out]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(data), batch)
        x = np.ascontiguousarray(data[rows].T)
        kept: tuple[list, list] = ([], [])
        joined = model.joined_states(x, kept)
        error = model.position_probabilities(joined)
        error[:, target[rows], np.arange(batch)] -= 1
        error *= ((np.arange(WINDOW)[:, None] < used[rows]) * (weight[rows] / max(used[rows].sum(), 1)))[:, None]
        error = error.astype(np.float32)
        g_joined = model.out.T @ error
        grads = [
            *readers[0].back(x, kept[0], g_joined[:, :width]),
            *readers[1].back(x[::-1], kept[1], g_joined[::-1, width:-1]),
            np.tensordot(error, joined, ([0, 2], [0, 2])),
        ]
        shrink = min(1.0, 1.0 / max(np.sqrt(sum(float((g * g).sum()) for g in grads)), 1e-9))
        pace = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for value, g, m, v in zip(params, grads, mean, square):
            g = g * shrink
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            value -= pace * m / (np.sqrt(v) + 1e-8)
    return model


def train(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = 6000, excerpts: int = 3
) -> LanguageModel | None:
    """Fit the network on windows from at most ``sample`` labelled texts.

    Up to ``excerpts`` windows of each text start at places drawn from the
    identifier's hash, so all parts of long texts are represented; a text that
    fits into one window gives only that.  Rows with a null label or without a
    letter are left out; with no row left there is nothing to learn and the
    result is None.
    """
    places = F.greatest(F.length("text") - WINDOW // 2, F.lit(1))
    texts = (
        labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
        .where(F.col("lang").isNotNull() & has_letter(F.col("text")))
        .select(
            "id",
            "lang",
            F.array_distinct(
                F.array(*(F.substr("text", F.pmod(F.xxhash64(F.lit(f"start {k}"), F.col("id").cast("string")), places).cast("int") + 1, F.lit(WINDOW)) for k in range(excerpts)))
            ).alias("windows"),
        )
    )
    found = spread_sample(texts, "id", sample, labelled.select(lang_col).dropna().count()).toPandas()
    windows = [(whole_characters(w.encode()), lang) for texts, lang in zip(found["windows"], found["lang"]) for w in texts]
    return fit(*map(list, zip(*windows))) if windows else None


def whole_characters(text: bytes) -> bytes:
    """The first characters of a UTF-8 text that fit into a window."""
    return text[:WINDOW].decode(errors="ignore").encode()


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """Struct (lang, score) for each text: the likeliest language and its probability.

    Null texts, texts without a letter and everything scored without a model
    get language ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def likeliest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            lang, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            known = np.flatnonzero(texts.notna()) if model else []
            if len(known):
                p = model.document_probabilities([t.encode() for t in texts.iloc[known]])
                lang[known] = np.array(model.languages, object)[p.argmax(axis=1)]
                score[known] = p.max(axis=1).clip(0, 1)
            yield pd.DataFrame({"lang": lang, "score": score})

    return likeliest(F.when(has_letter(text), text))


def in_languages(
    docs: DataFrame, model: LanguageModel | None, languages: Collection[str] | None = None, least: float = 0.5, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The rows of ``docs`` whose text is in one of ``languages``, by default in any that the model knows.

    A text is in a language when the network gives that language at least
    ``least`` of the probability, so texts that are a mixture, noise or without
    a letter go.  All columns are kept, and a null ``lang_col`` is filled in.
    Without a model there is no telling, and only texts without a letter go.
    """
    if model is None:
        return docs.where(has_letter(docs[text_col]))
    found = with_computed(docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc")), "found", language_of(F.col("doc")[text_col], model))
    wanted = found.where(F.col("found.lang").isin(*(languages or model.languages)) & (F.col("found.score") >= least))
    filled = F.coalesce(F.col("doc")[lang_col], F.col("found.lang"))
    return wanted.select(*(filled.alias(c) if c == lang_col else F.col("doc")[c].alias(c) for c in docs.columns))
