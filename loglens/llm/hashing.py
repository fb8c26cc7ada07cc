"""Vectorised word hashing of Arrow text columns inside Python tasks.

Words are maximal runs of bytes other than ASCII white space.  A word's 64-bit
hash is a polynomial over its bytes, read off one running sum per slice of
text, so the cost is a few array operations per byte and none per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from loglens.llm.common import kept

U = np.uint64
_BASE = U(0x9E3779B97F4A7C15 | 5)
_INVERSE = U(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.Generator(np.random.PCG64(20111)).integers(1, 1 << 63, 256, dtype=U)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    tables: dict[int, np.ndarray] = kept("powers", dict)
    known = tables.get(base)
    if known is None or len(known) < n:
        size = max(n, 1 << 16)
        with np.errstate(over="ignore"):
            known = np.cumprod(np.concatenate([np.ones(1, U), np.full(size - 1, base, U)]), dtype=U)
        if size <= 1 << 24:
            tables[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    with np.errstate(over="ignore"):
        h = (h ^ (h >> U(33))) * U(0xFF51AFD7ED558CCD)
        h = (h ^ (h >> U(33))) * U(0xC4CEB9FE1A85EC53)
        return h ^ (h >> U(33))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts together and each text's start; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0] : starts[-1]]
    return data, starts - starts[0]


def slices(texts: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts of about ``most_bytes``, with the row each starts at.

    Arrow keeps what the work on a run has freed; it is given back after each.
    """
    _, starts = buffers(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + most_bytes, "right")) - 1)
        yield at, texts.slice(at, end - at)
        pa.default_memory_pool().release_unused()
        at = end


def word_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of each word in ``data``, and the first word of each text.

    The third array has one entry more than there are texts.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(starts), np.int64)
    word = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[starts] = True
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1] | cut[1:-1]
    last[:-1] &= ~word[1:] | cut[1:-1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return begin, end, np.searchsorted(begin, starts)


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``fold_case`` treats A-Z as a-z."""
    with np.errstate(over="ignore"):
        terms = (_FOLDED if fold_case else _CODES)[data]
        terms *= powers(int(_BASE), len(data))
        sums = np.concatenate([np.zeros(1, U), np.cumsum(terms, dtype=U)])
        return mix((sums[end] - sums[begin]) * powers(int(_INVERSE), len(data) + 1)[begin])


def window_hashes(words: np.ndarray, size: int, seed: int = 0x2545F4914F6CDD1D) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes, by its first word."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, U)
    with np.errstate(over="ignore"):
        for k in range(size):
            out *= U(seed | 1)
            out += words[k : k + n]
    return mix(out)
