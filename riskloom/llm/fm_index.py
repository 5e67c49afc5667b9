"""A compressed full-text index over sequences of words, searched backwards.

The index keeps the Burrows-Wheeler transform of its sequences in a wavelet
tree of packed bits, and for every suffix the range of suffixes that share its
first words. A pattern is matched from its last word to its first; once it is
as long as the wanted window, its last word is dropped before the next one is
added, so one step per word gives the matches of every window.
"""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Counts of a symbol before a position, in one bit per position and level."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.bits = range(max(1, int(largest).bit_length()) - 1, -1, -1)
        self.levels = []
        for bit in self.bits:
            ones = symbols >> bit & 1 == 1
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int32)])
            self.levels.append((packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        every = np.arange(largest + 1)
        self.start = self._descend(every, np.zeros(len(every), np.int64))

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, (packed, before, zeros) in zip(self.bits, self.levels):
            block, place = positions >> 6, (positions & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << place) - np.uint64(1)))
            positions = np.where(symbols >> bit & 1, zeros + ones, positions - ones)
        return positions

    def count(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        return self._descend(symbols, positions) - self.start[symbols]


class FmIndex:
    """Index of word sequences for windows of ``window`` words.

    ``words`` are the sequences end to end, as numbers from 1; each is followed by a 0.
    """

    def __init__(self, words: np.ndarray, window: int):
        size, ends = len(words), np.flatnonzero(words == 0)
        # Every end is a symbol of its own, so no two suffixes are equal.
        rank = words + len(ends)
        rank[ends] = np.arange(len(ends))
        same, left, length, at = np.ones(size - 1, bool), window - 1, 1, np.arange(size)
        ranks = [rank]
        while True:
            following = np.append(rank[length:], np.zeros(min(length, size), np.int64))[:size]
            pair = rank * (int(rank.max()) + int(following.max()) + 2) + following
            order = np.argsort(pair, kind="stable")
            rank = np.empty(size, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(np.diff(pair[order]) != 0)])
            length *= 2
            ranks.append(rank)
            if rank[order[-1]] == size - 1 and length >= window:
                break
        # Neighbouring suffixes that share one word less than a window.
        first, second = order[:-1], order[1:]
        for power in reversed(range(len(ranks))):
            if left >= 1 << power:
                same &= ranks[power][np.minimum(first, size - 1)] == ranks[power][np.minimum(second, size - 1)]
                first, second, left = first + (1 << power), second + (1 << power), left - (1 << power)
        opens = np.flatnonzero(np.concatenate([[True], ~same]))
        group = np.cumsum(np.concatenate([[True], ~same])) - 1
        self.group_start, self.group_end = opens[group], np.append(opens[1:], size)[group]
        largest = int(words.max(initial=0))
        self.tree = WaveletTree(words[at[order] - 1], largest)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=largest + 1))])
        self.window = window

    def window_matches(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """For each window of each indexed sequence, by its first word, how often the index holds it."""
        lengths = np.array([len(sequence) for sequence in sequences])
        ends = np.cumsum(lengths)
        words = np.concatenate(sequences)
        found = np.zeros(len(words), np.int64)
        low = np.zeros(len(sequences), np.int64)
        high = np.full(len(sequences), len(self.group_start))
        for step in range(int(lengths.max())):
            lane = np.flatnonzero(lengths > step)
            place = ends[lane] - 1 - step
            if step >= self.window:
                low[lane], high[lane] = self.group_start[low[lane]], self.group_end[low[lane]]
            word = words[place]
            both = self.tree.count(np.concatenate([word, word]), np.concatenate([low[lane], high[lane]]))
            low[lane], high[lane] = self.first[word] + both[: len(lane)], self.first[word] + both[len(lane) :]
            if step >= self.window - 1:
                found[place] = high[lane] - low[lane]
        starts = ends - lengths
        return [found[a : max(a, b - self.window + 1)] for a, b in zip(starts, ends)]
