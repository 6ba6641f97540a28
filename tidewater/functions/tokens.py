"""Word splitting rules.

Two rules are used by the jobs:

* ``space_tokens``: split at every single space the way ``String.split(" ")``
  does on the JVM: leading and inner empty words are kept, trailing empty
  words are dropped, an empty text gives one empty word and a text of only
  spaces gives none.  Tabs stay inside words.
* ``text_words``: split at spaces, carriage returns and line feeds and drop
  empty pieces; used for prose documents that hold many lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(col: Column | str, keep_empty: bool = True) -> Column:
    """Array of words of ``col`` split at single spaces; null text gives an empty array."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.rtrim(c)
    words = (
        F.when(c.isNull(), F.array().cast("array<string>"))
        .when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
    if not keep_empty:
        words = F.filter(words, lambda w: w != "")
    return words


def text_words(col: Column | str) -> Column:
    """Array of non-empty words of ``col`` split at spaces, CR and LF; null gives none."""
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(F.coalesce(c, F.lit("")), "[ \r\n]", -1)
    return F.filter(pieces, lambda w: w != "")
