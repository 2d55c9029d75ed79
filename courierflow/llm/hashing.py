"""64-bit hashes of words and word windows, computed for a whole text at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)
#: A fixed random value for each byte.
_BYTES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, np.uint64(base), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... modulo 2**64; kept for texts of usual length."""
    return _powers(base, max(1 << 17, 1 << (count - 1).bit_length()))[:count]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of all bits over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any part of ``data`` follows; see ``part_hashes``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers(_BASE, len(data) or 1)[:len(data)], out=sums[1:])
    return sums


def part_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges from ``starts`` to ``ends``: equal ranges have equal hashes."""
    return mixed((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))


def distinct(x: np.ndarray) -> np.ndarray:
    """Distinct values in ascending order."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """For each text the distinct hashes of all runs of ``width`` words, ascending; a shorter text is one run.

    Words are runs of bytes other than ASCII blanks. Many short texts are best given together.
    """
    chars = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    blank = _BLANK[chars]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    words = part_hashes(prefix_sums(chars), edges[::2], edges[1::2])
    ends = np.cumsum([len(t) + 1 for t in texts])  # of each text among ``chars``
    bounds = np.concatenate([[0], np.searchsorted(edges[::2], ends, side="right")])
    runs = _runs(words, width) if len(words) >= width else words[:0]
    out = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        own = runs[start:end - width + 1] if end - start >= width else _runs(words[start:end], end - start)
        out.append(distinct(own))
    return out


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    if not width:
        return words[:0]
    count = len(words) - width + 1
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k:k + count]
    return mixed(total + np.uint64(width))
