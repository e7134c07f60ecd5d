"""Run-length index of repetitive texts: how long a match each position has elsewhere.

The texts are sorted into a Burrows-Wheeler transform, of which only the runs of equal symbols
matter.  Where a run starts or ends, the place in the text and the length of the match with the
neighbouring suffix are sampled.  Inside a run both suffixes are preceded by the same symbol, so
that one step back in the text makes their match one longer.  Streaming over the text from one
sampled place to the next therefore gives the longest match of every position, and the more a
text repeats, the fewer samples there are.
"""

from __future__ import annotations

import numpy as np


class RunLengthIndex:
    """Index of ``texts`` (byte strings); no match crosses from one text to the next."""

    def __init__(self, texts: list[bytes]) -> None:
        lengths = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        self.symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + len(texts)
        self.symbols[self.ends] = np.arange(len(texts))  # every text ends in a symbol of its own
        order = self._sort()
        before = self.symbols[order - 1]
        head = np.flatnonzero(before[1:] != before[:-1]) + 1
        common = self._common(order[head - 1], order[head])
        self.run_starts = np.r_[order[0], order[head]], np.r_[0, common]
        self.run_ends = np.r_[order[head - 1], order[-1]], np.r_[common, 0]

    def _sort(self) -> np.ndarray:
        """Suffixes in order, by doubling; keeps the ranks by the first 1, 2, 4, ... symbols."""
        rank, self.ranks, width = self.symbols, [self.symbols], 1
        while True:
            key = rank * (len(rank) + len(self.ends) + 257)
            key[:-width] += rank[width:] + 1
            order = np.argsort(key)
            ordered = key[order]
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
            if rank[order[-1]] == len(rank) - 1:
                return order
            self.ranks.append(rank)
            width *= 2

    def _common(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Length of the match between the suffixes at each pair of places."""
        length = np.zeros_like(one)
        for k in range(len(self.ranks) - 1, -1, -1):
            rank = self.ranks[k]
            length += (rank[one + length] == rank[two + length]).astype(np.int64) << k
        return length

    def longest_matches(self) -> np.ndarray:
        """For every place of the joined texts, the longest match that starts anywhere else."""
        here = np.arange(len(self.symbols))
        best = np.zeros_like(here)
        for places, lengths in (self.run_starts, self.run_ends):
            sampled, value = np.zeros_like(here), np.zeros_like(here)
            sampled[places], value[places] = places, lengths
            last = np.maximum.accumulate(sampled)
            best = np.maximum(best, value[last] - (here - last))
        return best

    def repeated(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretches covered by matches of at least ``length``: text number, start and end in it."""
        long = np.r_[False, self.longest_matches() >= length, False]
        edges = np.flatnonzero(long[1:] != long[:-1])
        first, last = edges[::2], edges[1::2] - 1
        text = np.searchsorted(self.ends, first)
        return text, first - self.starts[text], last - self.starts[text] + length
