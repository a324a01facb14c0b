"""Replay of BPE merges over many words at once, through an index from token pair to places."""

from __future__ import annotations

import heapq

import numpy as np

_NO_PAIR = np.iinfo(np.int32).max


class PairMerges:
    """Merges ``{(left, right): (rank, merged)}`` of token ids; ranks run from 0 or are the ids."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]):
        self.end = max(max(a, b, m) for (a, b), (_, m) in merges.items()) + 1  # stands between words
        self.base = self.end + 1
        order = sorted((a * self.base + b, rank, merged) for (a, b), (rank, merged) in merges.items())
        self.keys = np.array([o[0] for o in order], np.int64)
        self.ranks = np.array([o[1] for o in order], np.int32)
        self.merged = {rank: merged for _, rank, merged in order}

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NO_PAIR)

    def encode(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words in order, and the number of tokens of each word.

        ``symbols`` holds the first ids of all words in a row, ``sizes`` how many each word has.
        """
        edges = np.cumsum(sizes + 1) - 1
        tokens = np.full(int((sizes + 1).sum()) + 1, self.end, np.int64)
        inside = np.ones(len(tokens), bool)
        inside[edges] = inside[-1] = False
        tokens[inside] = symbols
        kept = self._replay(tokens) & (tokens != self.end)
        return tokens[kept], np.diff(np.cumsum(kept)[edges], prepend=0)

    def _replay(self, tokens: np.ndarray) -> np.ndarray:
        """Apply every merge in rank order, in place; returns which places still hold a token."""
        n = len(tokens)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        alive = np.ones(n, bool)
        rank_at = np.full(n, _NO_PAIR, np.int32)  # of the pair that begins at each place
        rank_at[:-1] = self._pair_ranks(tokens[:-1], tokens[1:])
        places: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def add(at: np.ndarray) -> None:
            found = rank_at[at]
            order = np.argsort(found, kind="stable")
            found, at = found[order], at[order]
            cuts = np.flatnonzero(np.diff(found, prepend=-1)).tolist()
            for rank, start, end in zip(found[cuts].tolist(), cuts, [*cuts[1:], len(at)]):
                if rank in places:
                    places[rank].append(at[start:end])
                else:
                    places[rank] = [at[start:end]]
                    heapq.heappush(waiting, rank)

        add(np.flatnonzero(rank_at != _NO_PAIR))
        while waiting:
            rank = heapq.heappop(waiting)
            at = np.sort(np.concatenate(places.pop(rank)))
            at = at[(rank_at[at] == rank) & (np.diff(at, prepend=-1) > 0)]
            if not len(at):
                continue
            chained = after[at[:-1]] == at[1:]
            if chained.any():  # as in "aaa": the leftmost pair first, none that shares its token
                step = np.arange(len(at))
                first = np.maximum.accumulate(np.where(np.append(False, chained), 0, step))
                at = at[(step - first) % 2 == 0]
            gone = after[at]
            following = after[gone]
            tokens[at] = self.merged[rank]
            alive[gone] = False
            rank_at[gone] = _NO_PAIR
            after[at] = following
            before[following] = at
            touched = np.concatenate([at, np.maximum(before[at], 0)])
            ranks = self._pair_ranks(tokens[touched], tokens[after[touched]])
            rank_at[touched] = ranks
            if len(touched := touched[ranks != _NO_PAIR]):
                add(touched)
        return alive
