"""Canonical length-limited Huffman codes for token ids, vectorised over whole blocks."""

from __future__ import annotations

import functools

import numpy as np

# Each code has at most this many bits, or as many as the number of ids needs.
LONGEST_CODE = 18
# Tokens between two recorded bit offsets. A block's stretches between offsets
# are decoded side by side.
STRETCH = 256


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits by package-merge; 0 for unused ids."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    longest = max(longest, int(len(used) - 1).bit_length())
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(longest):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        merged = merged[order]
        pairs = len(merged) // 2
        packages = merged[:2 * pairs].reshape(pairs, 2).sum(axis=1)
    taken = 2 * len(used) - 2
    for is_id in reversed(levels):
        ids = int(is_id[:taken].sum())
        lengths[used[:ids]] += 1
        taken = 2 * (taken - ids)
    return lengths


class Codebook:
    """The canonical code that a table of code lengths defines."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.width = max(1, int(self.lengths.max(initial=0)))
        used = np.flatnonzero(self.lengths)
        self.order = used[np.argsort(self.lengths[used], kind="stable")]
        spans = np.int64(1) << (self.width - self.lengths[self.order])
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[self.order] = (np.cumsum(spans) - spans) >> (self.width - self.lengths[self.order])
        self.spans = spans

    @functools.cached_property
    def table(self) -> np.ndarray:
        """The id that each ``width``-bit window begins with."""
        table = np.zeros(1 << self.width, np.int64)
        ids = np.repeat(self.order, self.spans)
        table[:len(ids)] = ids
        return table

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The coded block, and the bit offset of every ``STRETCH``-th id."""
        bits = self.lengths[ids]
        ends = np.cumsum(bits)
        offsets = ends - bits
        words = np.zeros((int(ends[-1]) if len(ids) else 0) // 32 + 3, np.int64)
        if len(ids):
            placed = self.codes[ids] << (64 - 1 - bits - (offsets & 31))
            home = offsets >> 5
            firsts = np.flatnonzero(np.diff(home, prepend=-1))
            words[home[firsts]] += np.add.reduceat(placed >> 31, firsts)
            words[home[firsts] + 1] += np.add.reduceat(placed & 0x7FFFFFFF, firsts) << 1
        return words.astype(">u4").tobytes(), offsets[::STRETCH].astype("<u4")

    def decode(self, coded: bytes, offsets: np.ndarray, size: int) -> np.ndarray:
        """The ``size`` ids of a block, all its stretches in step."""
        words = np.frombuffer(coded, ">u4").astype(np.int64)
        pairs = (words[:-1] << 31) | (words[1:] >> 1)
        at = offsets.astype(np.int64)
        ids = np.zeros((len(at), STRETCH), np.uint32)
        mask, last = (1 << self.width) - 1, len(pairs) - 1
        for step in range(min(STRETCH, size)):
            window = pairs[np.minimum(at >> 5, last)] >> (63 - self.width - (at & 31))
            found = self.table[window & mask]
            ids[:, step] = found
            at += self.lengths[found]
        return ids.reshape(-1)[:size]
