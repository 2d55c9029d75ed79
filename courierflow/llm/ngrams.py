"""Character n-grams of texts as 64-bit integers, many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GRAM_BYTES = 5
#: Texts are handled in groups of about so many characters, to bound the arrays that they need.
SLICE_CHARS = 500_000

_GAP = b" " * (GRAM_BYTES - 1)
#: ASCII letters stay, other ASCII turns into blanks; bytes of other letters stay.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def prepared(text: str) -> bytes:
    """Lower-case letters with one blank between words."""
    return letters_only(text.lower().encode())


def letters_only(data: bytes) -> bytes:
    return b" ".join(data.translate(_LETTERS).split())


def slices_of(indices: list[int], texts: list[str | None]) -> Iterator[list[int]]:
    """Groups of ``indices`` whose texts have about ``SLICE_CHARS`` together; a longer text is a group of its own."""
    group, size = [], 0
    for i in indices:
        if group and size + len(texts[i]) > SLICE_CHARS:
            yield group
            group, size = [], 0
        group.append(i)
        size += len(texts[i])
    if group:
        yield group


def grams_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the texts in a row, and where each text's begin. Every text has at least one."""
    data = b"".join(_GAP + t for t in texts) + b" " * 8
    starts = np.cumsum([0] + [len(t) + len(_GAP) for t in texts[:-1]])
    count = len(data) - 8
    words = np.ndarray((count,), "<u8", data, 0, (1,))  # eight bytes from every offset
    return words & np.uint64((1 << 8 * GRAM_BYTES) - 1), starts


def distinct_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of the texts and in how many texts each occurs."""
    found = [np.unique(grams_of([prepared(t)])[0]) for t in texts]
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.unique(np.concatenate(found), return_counts=True)
