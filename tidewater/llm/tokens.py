"""Token ids of whole texts, cut into pieces no longer than a sequence."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level vocabularies cut a text before merging: contractions, then letters, digits or signs with the space before them.
CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = np.array([0], "<u4").tobytes()


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, others from U+0100 on."""
    shown = [c for c in range(256) if 0x21 <= c <= 0x7E or 0xA1 <= c <= 0xFF and c != 0xAD]
    hidden = [c for c in range(256) if c not in shown]
    return {chr(c): c for c in shown} | {chr(256 + k): c for k, c in enumerate(hidden)}


@lru_cache(maxsize=2)
def encoding(tokenizer: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a tokenizer's JSON description; it stays with the Python worker."""
    described, of_character = json.loads(tokenizer), byte_characters()
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    ranks = {bytes(of_character[c] for c in token): rank for token, rank in described["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=CUTS, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def patient_tokenizer(tokenizer: str) -> Tokenizer:
    """The same vocabulary in a slower library, which takes white space of any length."""
    return Tokenizer.from_str(tokenizer)


def text_ids(text: str, tokenizer: str) -> bytes:
    """Ids of the whole text as little-endian 32-bit numbers; where the text spells an added token, that token's id stands."""
    try:
        ids = encoding(tokenizer).encode(text, allowed_special="all", disallowed_special=())
    except ValueError:  # hundreds of thousands of blanks in a row exceed the stack of its pattern matcher
        ids = patient_tokenizer(tokenizer).encode(text, add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes()


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every text, closed by id 0 and cut into pieces of at most ``length`` tokens.

    Columns: ``id``, ``piece`` (from 0), ``start`` (the text's tokens before
    it), ``length`` and ``ids`` (packed little-endian 32-bit numbers).  Only a
    longer text is cut, into full pieces behind a first one that may be
    shorter.  A null text counts as empty and gives one piece of one token.
    Other columns are ignored.
    """
    tokenizer = Path(tokenizer_path).read_text(encoding="utf-8")
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, len(batch), 500)):
                rows = []
                for row, text in enumerate(part.column("text")):
                    ids = text_ids(text.as_py(), tokenizer) + END_OF_TEXT
                    total = len(ids) // 4
                    edges = [0, *range(total % length or length, total + 1, length)] if total > length else [0, total]
                    rows += [(row, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
                row, piece, start, size, ids = zip(*rows)
                columns = [part.column("id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary")
