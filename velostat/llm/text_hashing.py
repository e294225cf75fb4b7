"""Hashes of every word and character run in a group of whole texts, without Python loops.

A word's hash is a polynomial over its code points modulo 2**64, taken from
running sums over the joined texts, then mixed. Equal words hash equally in
every task and on every machine.
"""

from __future__ import annotations

import functools

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Separators between joined texts: a run of up to this many characters that
# starts inside one text never reaches the next.
PAD = 3


@functools.cache
def word_characters() -> np.ndarray:
    """Which code points belong to words: letters, digits and the underscore."""
    table = np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)
    table[ord("_")] = True
    return table


@functools.cache
def visible_characters() -> np.ndarray:
    """Which code points are not white space."""
    return ~np.fromiter((chr(c).isspace() for c in range(0x110000)), bool, 0x110000)


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    powers = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        powers.append(np.cumprod(steps, dtype=np.uint64))
    return powers[0], powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit value for each input value (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The joined texts' code points, and where each text begins."""
    gap = "\n" * PAD
    joined = gap.join(texts) + gap
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + PAD
    return (np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32),
            np.cumsum(lengths) - lengths)


def hash_words(points: np.ndarray, begins: np.ndarray, characters: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of ``characters``, in order, and the text it stands in."""
    edges = np.flatnonzero(np.diff(characters[points], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(20, int(len(points)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(points * up[:len(points)], out=sums[1:])
    return (mix((sums[ends] - sums[starts]) * down[starts]),
            np.searchsorted(begins, starts, "right") - 1)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of each text, and the text of each word."""
    points, begins = code_points([t.lower() for t in texts])
    return hash_words(points, begins, word_characters())
