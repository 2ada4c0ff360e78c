"""Word and shingle hashing over Arrow text columns, vectorised with numpy.

A column's bytes are hashed where they lie: word ends are found once for the
whole batch, and every word gets a 64-bit polynomial hash from prefix sums.
Nothing is cut short; working memory beyond one byte map of the batch is bounded
by ``SEGMENT`` whatever the length of a text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT = 1 << 17
#: From so many bytes on, words get a cryptographic hash: long ones can be built to share a polynomial one.
LONG_WORD = 1 << 8
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random 64-bit value per byte, upper-case letters sharing that of their lower case.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))[_FOLD]


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: list[np.ndarray] = []


def _power_tables() -> list[np.ndarray]:
    if not _tables:
        _tables.extend((powers(BASE, SEGMENT + LONG_WORD), powers(INVERSE, SEGMENT + LONG_WORD)))
    return _tables


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its ``len + 1`` offsets; a null text has no bytes."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text, A-Z folded to lower case.

    Returns the hashes in order and, per text, the index of its first word
    (with one more entry for the end).
    """
    data, offsets = text_buffers(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = ~_SPACE[data]
    first = np.ones(len(data), dtype=bool)
    first[1:] = ~solid[:-1]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True  # a text's first byte never continues the text before it
    starts = np.flatnonzero(first & solid)
    last = np.ones(len(data), dtype=bool)
    last[:-1] = first[1:] | ~solid[1:]
    ends = np.flatnonzero(last & solid) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    up, down = _power_tables()
    at = 0
    while at < len(starts):
        origin = starts[at]
        upto = max(at + 1, int(np.searchsorted(starts, origin + SEGMENT)))
        if ends[upto - 1] - origin > SEGMENT + LONG_WORD - 1:  # the last word is a long one
            upto -= upto - 1 > at
        if ends[upto - 1] - origin <= SEGMENT + LONG_WORD - 1:
            piece = data[origin : ends[upto - 1]]
            sums = np.zeros(len(piece) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[piece] * up[: len(piece)], out=sums[1:])
            a, b = starts[at:upto] - origin, ends[at:upto] - origin
            hashes[at:upto] = (sums[b] - sums[a]) * down[a]
        at = upto
    for i in np.flatnonzero(ends - starts >= LONG_WORD):
        digest = hashlib.blake2b(_FOLD[data[starts[i] : ends[i]]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted distinct hashes of ``words``-word shingles.

    A text with fewer words gives one shingle, its whole word sequence; a text
    without words gives none.
    """
    hashes, firsts = word_hashes(column)
    total = len(hashes)
    owner = np.repeat(np.arange(len(column)), np.diff(firsts))
    joined = hashes.copy()
    for k in range(1, words):
        following = np.zeros(total, dtype=np.uint64)
        if k < total:
            following[:-k] = np.where(owner[k:] == owner[:-k], hashes[k:], np.uint64(0))
        joined = joined * np.uint64(BASE) + following
    joined = mix(joined)
    for a, b in zip(firsts[:-1], firsts[1:], strict=True):
        ordered = np.sort(joined[a : max(b - words + 1, min(a + 1, b))])
        yield ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered
