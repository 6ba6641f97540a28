"""Fast word splitting on UTF-8 bytes.

Only the letters A to Z are lower-cased, and every character beyond ASCII
belongs to a word, so splitting bytes gives the same words as splitting text.
"""

from __future__ import annotations

_WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def alphanumeric_words(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A to Z lower-cased."""
    return text.encode().translate(_WORD_BYTES).split()


def spaced_words(text: str) -> list[bytes]:
    """Runs of anything but ASCII white space, with A to Z lower-cased."""
    return text.encode().lower().split()
