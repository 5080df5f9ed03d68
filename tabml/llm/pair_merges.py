"""Byte-pair merges of many words at once, through an index of where each pair occurs."""

from __future__ import annotations

import heapq

import numpy as np

#: Rank of a pair that never merges, and of a position whose symbol was merged away.
_NEVER, _GONE = np.iinfo(np.int32).max, -1


class PairMerges:
    """Applies ranked merges to symbols of all given words in ascending rank.

    ``left`` and ``right`` are the symbols of each pair that merges, ``rank`` its
    priority (lowest first) and ``merged`` the symbol it becomes.  Pairs of one
    rank must become the same symbol.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray):
        keys = np.asarray(left, np.int64) << 32 | np.asarray(right, np.int64)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(np.asarray(rank, np.int32)[order], _NEVER)
        self._merged = dict(zip(np.asarray(rank).tolist(), np.asarray(merged).tolist()))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self._keys, keys)
        return np.where(self._keys[at] == keys, self._ranks[at], _NEVER)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the words whose symbols lie end to end; return what is left and each word's new length.

        ``index`` maps the rank of each pair to the positions where it starts.
        The lowest rank is merged everywhere, left to right where pairs overlap;
        the pairs beside each merge change, and their positions join the lists
        of their new ranks.  A position left in an old list is recognised by its
        current rank.
        """
        n = len(symbols)
        if not n:
            return symbols, lengths
        symbols = symbols.astype(np.int64)
        ends = np.cumsum(lengths)
        after = np.arange(1, n + 1)
        after[ends[lengths > 0] - 1] = n  # position n stands for "no neighbour"
        before = np.full(n + 1, n)
        before[after] = np.arange(n)
        before[n] = n
        symbols = np.append(symbols, -1)
        after = np.append(after, n)
        ranks = np.full(n + 1, _NEVER, np.int32)
        inner = np.flatnonzero(after[:n] < n)
        ranks[inner] = self._rank(symbols[inner], symbols[inner + 1])

        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(positions: np.ndarray) -> None:
            found = ranks[positions]
            positions, found = positions[found != _NEVER], found[found != _NEVER]
            if not len(found):
                return
            order = np.argsort(found, kind="stable")
            positions, found = positions[order], found[order]
            cuts = [0, *(np.flatnonzero(found[1:] != found[:-1]) + 1).tolist(), len(found)]
            for rank, lo, hi in zip(found[cuts[:-1]].tolist(), cuts, cuts[1:]):
                if rank in index:
                    index[rank].append(positions[lo:hi])
                else:
                    index[rank] = [positions[lo:hi]]
                    heapq.heappush(active, rank)

        note(inner)
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            here = np.concatenate(lists)
            here = np.unique(here[ranks[here] == rank])
            if len(here) > 1:
                here = _leftmost(here, after)
            if not len(here):
                continue
            gone = after[here]
            beyond = after[gone]
            symbols[here] = self._merged[rank]
            ranks[gone] = _GONE
            after[here] = beyond
            before[beyond] = here
            before[n] = n
            left = before[here]
            changed = np.concatenate([here, left[left < n]])
            ranks[changed] = self._rank(symbols[changed], symbols[after[changed]])
            note(changed)
        alive = ranks[:n] != _GONE
        counts = np.concatenate([[0], np.cumsum(alive)])
        return symbols[:n][alive], counts[ends] - counts[ends - lengths]


def _leftmost(starts: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of equal pairs that overlap in a row (as in "aaa"), every second one from the left."""
    follows = starts[1:] == after[starts[:-1]]
    if not follows.any():
        return starts
    place = np.arange(len(starts))
    first = np.maximum.accumulate(np.where(np.concatenate([[False], follows]), 0, place))
    return starts[(place - first) % 2 == 0]
