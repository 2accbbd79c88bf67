"""Word and shingle hashes of one text, computed on whole byte arrays at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so that every power has an inverse modulo 2^64


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=None)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse, 2^bits of each."""
    step = int(_STEP)
    inverse = pow(step, -1, 1 << 64)
    up, down = np.full(1 << bits, step, np.uint64), np.full(1 << bits, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def hash_words(data: bytes, in_word: bytes) -> np.ndarray:
    """A 64-bit hash of every word of ``data``: the maximal runs of bytes that ``in_word`` maps to 1.

    ``in_word`` has 256 entries of 0 or 1, one for each byte value.
    """
    inside = np.frombuffer(b"\0" + data.translate(in_word) + b"\0", np.int8)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _powers(max(12, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(np.frombuffer(data, np.uint8) * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words; of all words if there are fewer."""
    length = min(length, len(words))
    if length == 0:
        return words
    n = len(words) - length + 1
    runs = words[:n].copy()
    for k in range(1, length):
        runs = mixed(runs) + words[k : k + n]
    return mixed(runs ^ np.uint64(length))
