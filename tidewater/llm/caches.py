"""A memo of per-word results whose size stays bounded."""

from __future__ import annotations

from collections.abc import Callable


class WordMemo(dict):
    """``memo[word]`` computes ``make(word)`` once; the memo is emptied when it holds ``limit`` words."""

    def __init__(self, make: Callable, limit: int = 300_000) -> None:
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.make(word)
        return value

    def __reduce__(self):
        return WordMemo, (self.make, self.limit)
