"""Vectorised hashing of the words of whole texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_random = np.random.default_rng(20_240_229)
_BYTE_VALUES = _random.integers(0, 2**64, 256, np.uint64)
_STEP = int(_random.integers(0, 2**63)) * 2 + 1
_BACK = pow(_STEP, -1, 2**64)
#: Lower-cases A-Z and turns every kind of ASCII white space into a blank.
FOLD = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_WINDOW = 250_000


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values, so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_STEP, 2 * _WINDOW), _powers(_BACK, 2 * _WINDOW)


class Words(NamedTuple):
    """Words of several texts: text ``i`` has words ``edges[i]`` to ``edges[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    edges: np.ndarray
    data: bytes


def _hash_window(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = np.frombuffer(data, np.uint8)
    solid = np.r_[False, raw != 32, False]
    turns = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = turns[::2], turns[1::2]
    up, down = (_UP, _DOWN) if len(raw) <= len(_UP) else (_powers(_STEP, len(raw)), _powers(_BACK, len(raw)))
    sums = np.r_[np.uint64(0), np.cumsum(_BYTE_VALUES[raw] * up[: len(raw)], dtype=np.uint64)]
    return scramble((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts, ends


def hash_words(texts: list[str | None]) -> Words:
    """Hashes and places of all words (runs without white space, A-Z lower-cased); null has none.

    Long input is worked off in windows that end between words.
    """
    coded = [(t or "").encode() for t in texts]
    data = b" ".join(coded).translate(FOLD)
    found, at = [], 0
    while at < len(data):
        stop = len(data) if at + _WINDOW >= len(data) else data.rfind(b" ", at, at + _WINDOW)
        stop = stop if stop > at else data.find(b" ", at + _WINDOW)
        stop = stop if stop > at else len(data)
        hashes, starts, ends = _hash_window(data[at:stop])
        found.append((hashes, starts + at, ends + at))
        at = stop + (stop < len(data))
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    offsets = np.cumsum([0, *(len(c) + 1 for c in coded)])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data)


_PLACES = scramble(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def window_hashes(hashes: np.ndarray, places: list[int]) -> np.ndarray:
    """Hash of the words at ``places`` of every window of ``places[-1] + 1`` words."""
    n = len(hashes) - places[-1]
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for p in places:
        total += hashes[p : p + n] * _PLACES[p]
    return scramble(total)
