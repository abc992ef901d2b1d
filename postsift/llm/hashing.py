"""64-bit hashes of words and word shingles for many texts at once, in NumPy."""

from __future__ import annotations

import numpy as np

_LETTERS = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTERS[ord(" ")] = 0
_BASE = 0x9E3779B97F4A7C15


def normal_words(text: str) -> bytes:
    """The words of a text, A-Z in lower case, joined by one space; words end at ASCII white space only."""
    return b" ".join(text.encode().lower().split())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (in place)."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of texts made by ``normal_words``, and each text's number of words."""
    counts = np.array([t.count(b" ") + 1 if t else 0 for t in texts], np.int64)
    joined = b" ".join([t for t in texts if t])
    if not joined:
        return np.zeros(0, np.uint64), counts
    letters = np.frombuffer(joined, np.uint8)
    starts = np.concatenate([[0], np.flatnonzero(letters == 32) + 1])
    lengths = np.diff(np.append(starts, len(letters) + 1))
    place = np.arange(len(letters), dtype=np.int64)
    place -= np.repeat(starts, lengths)[: len(letters)]
    powers = np.full(int(lengths.max()), _BASE, np.uint64)
    powers[0] = 1
    values = _LETTERS[letters] * np.cumprod(powers)[place]
    return mix(np.add.reduceat(values, starts)), counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> list[np.ndarray]:
    """The distinct shingles of ``size`` words of each text, sorted; a shorter text is one shingle of all its words."""
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size if len(joined) else 0):
        joined += words[k: k + len(joined)] * factors[k]
    joined = mix(joined)
    out, at = [], 0
    for n in counts.tolist():
        if n >= size:
            out.append(np.unique(joined[at: at + n - size + 1]))
        elif n:
            out.append(mix((words[at: at + n] * factors[:n]).sum(keepdims=True) + np.uint64(n)))
        else:
            out.append(np.zeros(0, np.uint64))
        at += n
    return out
