"""Hashes of words and word shingles for whole columns of text, computed with numpy.

Works on the bytes of an Arrow string column, so no Python object is made per word.
A word is a longest run of bytes that are not separators. Its hash is a polynomial in
the bytes, read off running sums, so one pass over the bytes hashes all words. The
pass goes block by block (cut between words), which keeps the memory it needs
independent of the length of a text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(separators: bytes = WHITE_SPACE, fold_case: bool = True) -> np.ndarray:
    """The 64-bit code of each byte value; 0 marks a separator. With ``fold_case``,
    A-Z have the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[np.frombuffer(separators, np.uint8)] = 0
    return codes


class _Powers:
    """Powers of the polynomial's base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))


_POWERS = _Powers()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts (one entry more than
    texts); a null is an empty text."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), starts.astype(np.int64)


def word_hashes(column: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text.

    Returns the hashes in text order and, for each text, the index of its first word
    (with the total number of words as last entry).
    """
    data, starts = text_bytes(column)
    hashes, places = [], []
    begin, end = int(starts[0]), int(starts[-1])
    size = BLOCK_BYTES
    while begin < end:
        stop = min(begin + size, end)
        values = codes[data[begin:stop]]
        inside = values != 0
        cuts = starts[np.searchsorted(starts, begin, "right"):np.searchsorted(starts, stop)]
        if stop < end:
            gaps = np.flatnonzero(~inside)
            cut = max(gaps[-1] + 1 if len(gaps) else 0, cuts[-1] - begin if len(cuts) else 0)
            if cut == 0:  # one word fills the block
                size *= 2
                continue
            values, inside, stop = values[:cut], inside[:cut], begin + cut
            cuts = cuts[cuts < stop]
        inner = cuts - begin
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        first[inner] = inside[inner]
        last[inner - 1] = inside[inner - 1]
        a, b = np.flatnonzero(first), np.flatnonzero(last) + 1
        _POWERS.reach(len(values) + 1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _POWERS.up[:len(values)], out=sums[1:])
        hashes.append(mix((sums[b] - sums[a]) * _POWERS.down[a]))
        places.append(a + begin)
        begin, size = stop, BLOCK_BYTES
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), starts)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words of one text, in order. A text with fewer
    words has one run, the whole text; a text without words has none."""
    if len(words) < size:
        size = len(words)
    if size == 0:
        return words
    runs = len(words) - size + 1
    total = np.full(runs, size, np.uint64)
    for i in range(size):
        total = total * _STEP + words[i:i + runs]
    return mix(total)


def batches(column: pa.Array, codes: np.ndarray, rows: int = 256):
    """The word hashes of each text in turn, hashed ``rows`` texts at a time."""
    for start in range(0, len(column), rows):
        part = column.slice(start, rows)
        words, first = word_hashes(part, codes)
        for i in range(len(part)):
            yield words[first[i]:first[i + 1]]
