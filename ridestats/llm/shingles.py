"""Word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Words of a shingle.
WORDS = 5

#: Bytes of text that are hashed at a time.
CHUNK_BYTES = 1 << 20

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_random = np.random.default_rng(2024)
#: A random number for each byte; capital ASCII letters have those of their small ones.
_LETTER = _random.integers(1, 2**63, 256, dtype=np.uint64)
_LETTER[65:91] = _LETTER[97:123]
_PLACE = _random.integers(1, 2**63, WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads each bit of 64-bit numbers over all bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text.

    Words are separated by ASCII white space and compared without ASCII case.
    A text with fewer than WORDS words has one shingle, all its words; one
    without words has none.
    """
    chunk, size = [], 0
    for text in texts:
        chunk.append((text or "").encode())
        size += len(chunk[-1]) + 1
        if size >= CHUNK_BYTES:
            yield from _chunk_sets(chunk)
            chunk, size = [], 0
    yield from _chunk_sets(chunk)


def _chunk_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    if not texts:
        return
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    # A word's hash is the difference of two running sums, moved back to the place 0.
    sums = np.cumsum(_LETTER[data] * _powers(_BASE, len(data)))
    words = mix((sums[ends - 1] - sums[starts - 1]) * _powers(_INVERSE, len(data))[starts])
    borders = np.cumsum([1] + [len(t) + 1 for t in texts])
    first = np.searchsorted(starts, borders)
    joined = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for i in range(WORDS):
        joined += words[i : i + len(joined)] * _PLACE[i]
    joined = mix(joined)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= WORDS:
            found = np.sort(joined[a : b - WORDS + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif b > a:
            yield mix((words[a:b] * _PLACE[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)
