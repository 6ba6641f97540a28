"""Licence notices found through a positional index of their rarest words.

Every notice is indexed under its two rarest words, judged by how many
documents of the corpus hold them, together with their places in the notice.  A
text is first checked for the rarest words; where both words of a notice stand
at the right distance, the notice's mandatory phrase must follow word for word.
Since each occurrence of a phrase contains its rare words, none is missed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import alphanumeric_words

#: Phrases that name a licence: every place where one stands is counted.
NAMES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

#: Further notices, as (label, notice, mandatory phrase of it).
NOTICES = (
    ("agpl", "gnu affero general public license", "gnu affero general public license"),
    ("apache", "you may not use this file except in compliance with the license", "except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    ("bsd", "bsd license", "bsd license"),
    ("cc-by-nc", "cc by nc", "cc by nc"),
    ("cc-by-nd", "cc by nd", "cc by nd"),
    ("cc-by-sa", "cc by sa", "cc by sa"),
    ("cc-by", "creative commons attribution", "creative commons attribution"),
    ("cc0", "cc0 1 0 universal", "cc0 1 0"),
    ("epl", "eclipse public license", "eclipse public license"),
    ("gpl", "gnu gpl", "gnu gpl"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "distribute this software for any purpose"),
    ("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    ("mpl", "mozilla public license", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)

SCAN_SCHEMA = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[bytes, ...]
    phrase: tuple[bytes, ...]
    is_name: bool
    rare: tuple[int, ...] = ()  # places of its rarest words, the rarest first

    @property
    def phrase_at(self) -> int:
        n = len(self.phrase)
        return next(i for i in range(len(self.words)) if self.words[i : i + n] == self.phrase)


def templates() -> list[Template]:
    rows = [(label, text, text, True) for label, text in NAMES] + [(*n, False) for n in NOTICES]
    return [Template(label, tuple(alphanumeric_words(text)), tuple(alphanumeric_words(phrase)), name) for label, text, phrase, name in rows]


def document_frequencies(texts: DataFrame, text_col: str, vocabulary: frozenset[bytes]) -> tuple[int, dict[bytes, int]]:
    """Number of rows, and for each word of ``vocabulary`` how many of them hold it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            found[b""] += len(batch)
            for text in batch["text"]:
                found.update(vocabulary.intersection(alphanumeric_words(text)))
        yield pd.DataFrame({"word": list(found), "files": list(found.values())})

    rows = texts.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInPandas(count, "word binary, files long")
    files = {bytes(r.word): r.files for r in rows.groupBy("word").agg(F.sum("files").alias("files")).collect()}
    return files.pop(b"", 0), files


def build_index(texts: DataFrame, text_col: str = "text") -> list[Template]:
    """All templates with the places of their two words of highest inverse document frequency."""
    found = templates()
    rows, files = document_frequencies(texts, text_col, frozenset(w for t in found for w in t.phrase))

    def idf(word: bytes) -> float:
        return log((rows + 1) / (files.get(word, 0) + 1))

    def rarest(t: Template) -> tuple[int, ...]:
        places = range(t.phrase_at, t.phrase_at + len(t.phrase))
        return tuple(sorted(places, key=lambda i: (-idf(t.words[i]), i))[:2])

    return [Template(t.label, t.words, t.phrase, t.is_name, rarest(t)) for t in found]


def places_of(template: Template, words: list[bytes], positions: dict[bytes, list[int]]) -> list[int]:
    """Starts of the template where its rare words agree on the start and its mandatory phrase stands."""
    starts = set.intersection(*({p - i for p in positions.get(template.words[i], ())} for i in template.rare))
    at, n = template.phrase_at, len(template.phrase)
    return [s for s in starts if s + at >= 0 and tuple(words[s + at : s + at + n]) == template.phrase]


def coverage(template: Template, words: list[bytes], start: int) -> float:
    """Share of the template's words that stand in their places."""
    same = sum(0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(template.words))
    return same / len(template.words)


def scan(text: str, index: list[Template], first_words: frozenset[bytes], indexed: frozenset[bytes]) -> tuple:
    words = alphanumeric_words(text)
    if first_words.isdisjoint(words):
        return len(words), 0, None, None, "", "", 0.0
    positions: dict[bytes, list[int]] = {}
    for i, w in enumerate(words):
        if w in indexed:
            positions.setdefault(w, []).append(i)
    named, labels, starts, score = set(), set(), [], 0.0
    for template in index:
        if template.words[template.rare[0]] in positions and (found := places_of(template, words, positions)):
            labels.add(template.label)
            score = max(score, *(coverage(template, words, s) for s in found))
            if template.is_name:
                named.add(template.label)
                starts += found
    edges = (min(starts), max(starts)) if starts else (None, None)
    return len(words), len(starts), *edges, ",".join(sorted(named)), ",".join(sorted(labels)), score


def licenses_of(text: Column, index: list[Template]) -> Column:
    """Struct of what each text says about licences.

    ``n_base`` counts all places of the licence names, ``first_word`` and
    ``last_word`` are the smallest and largest of their starts (null without
    one), ``labels`` also holds what the longer notices show, and ``score`` is
    the largest share of a found notice's words that stand in place.  A null
    text counts as empty.
    """
    first_words = frozenset(t.words[t.rare[0]] for t in index)
    indexed = frozenset(t.words[i] for t in index for i in t.rare)

    @F.pandas_udf(SCAN_SCHEMA)
    def scan_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in SCAN_SCHEMA.split(", ")]
        for texts in batches:
            found = pd.DataFrame([scan(t, index, first_words, indexed) for t in texts], columns=names)
            yield found.astype({"first_word": "Int64", "last_word": "Int64"})

    return scan_texts(F.coalesce(text, F.lit("")))
