"""Encode each distinct word of a block of documents once and lay the ids back out per document."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Characters of text handled at a time, and distinct words remembered between blocks. Both only
# bound memory: a longer document is a block of its own, and a full memory forgets its rarest words.
BLOCK_CHARS = 6_000_000
MEMORY_UNITS = 1_200_000
#: The same for steps that share their executors' memory with other Python work.
SMALL_BLOCK, SMALL_MEMORY = 3_000_000, 300_000


def take_runs(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``values[s:s + n]`` for every pair of ``starts`` and ``counts``."""
    ends = np.cumsum(counts)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1])]


class UnitEncoder:
    """A dictionary from word to ids, filled by ``encode_many`` for the words not seen yet."""

    def __init__(self, encode_many: Callable[[list], tuple[np.ndarray, np.ndarray]],
                 memory: int = MEMORY_UNITS):
        self.encode_many = encode_many
        self.memory = memory
        self.index: dict = {}
        self.values = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.used = np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Keep the half of the memory's size that was used most."""
        kept = np.sort(np.argsort(-self.used, kind="stable")[:self.memory // 2])
        words = list(self.index)  # in the order of their numbers
        self.index = {words[i]: n for n, i in enumerate(kept.tolist())}
        self.values = take_runs(self.values, self.starts[kept], self.counts[kept])
        self.counts, self.used = self.counts[kept], self.used[kept] // 2
        self.starts = np.cumsum(self.counts) - self.counts

    def _learn(self, units: set) -> None:
        new = [u for u in units if u not in self.index]
        if not new:
            return
        if len(self.index) + len(new) > self.memory and len(self.index) > self.memory // 2:
            self._forget()
            new = [u for u in units if u not in self.index]
        values, counts = self.encode_many(new)
        starts = len(self.values) + np.cumsum(counts) - counts
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
        self.values = np.concatenate([self.values, values.astype(np.int32)])
        self.starts = np.concatenate([self.starts, starts])
        self.counts = np.concatenate([self.counts, counts])
        self.used = np.concatenate([self.used, np.zeros(len(new), np.int64)])

    def encode(self, documents: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the documents (lists of words) in order, and how many each one has."""
        seen: set = set()
        for units in documents:
            seen.update(units)
        self._learn(seen)
        look = self.index.__getitem__
        sizes = np.fromiter(map(len, documents), np.int64, len(documents))
        at = np.fromiter(map(look, chain.from_iterable(documents)), np.int64, int(sizes.sum()))
        self.used += np.bincount(at, minlength=len(self.used))
        counts = self.counts[at]
        ids = take_runs(self.values, self.starts[at], counts)
        ends = np.concatenate([[0], np.cumsum(counts)])
        edges = np.concatenate([[0], np.cumsum(sizes)])
        return ids, np.diff(ends[edges])


def text_blocks(batches: Iterator[pa.RecordBatch], column: str,
                chars: int = BLOCK_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut batches into slices of about ``chars`` characters; null texts become empty ones."""
    for batch in batches:
        start = size = 0
        sizes = pc.fill_null(pc.utf8_length(batch.column(column)), 0).to_pylist()
        for end, length in enumerate(sizes, 1):
            size += length
            if size >= chars or end == len(sizes):
                part = batch.slice(start, end - start)
                yield part, [t or "" for t in part.column(column).to_pylist()]
                start, size = end, 0


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Cut sorted batches anew, so that rows with equal first ``keys`` columns stay together.

    The numbers are where the groups of a batch start, and its end. Keys are numbers without nulls.
    """
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        joined = pa.concat_batches([*rest, batch])
        new = np.zeros(len(joined), bool)
        new[0] = True
        for i in range(keys):
            column = joined.column(i).to_numpy()
            new[1:] |= column[1:] != column[:-1]
        starts = np.flatnonzero(new).tolist()
        if starts[-1]:
            yield joined.slice(0, starts[-1]), starts
        rest = [joined.slice(starts[-1])]
    if rest:
        yield rest[0], [0, len(rest[0])]
