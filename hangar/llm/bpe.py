"""Byte-level BPE encoding and decoding by replaying the merges over a block's distinct words.

A merge never crosses the pieces that the split pattern cuts, so a corpus can be encoded through
its distinct pieces. Each task gathers the distinct pieces of a block of documents, lays them out
as one row of symbols, and keeps an inverted index from the rank of a token pair to the places
where that pair stands. The merges are applied in rank order, each to all its places at once; only
the pairs beside a merged place are looked up again. No rows are shuffled, and memory is bounded
by the block, whatever the size of the corpus.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar.llm.merges import PairMerges
from hangar.llm.units import SMALL_BLOCK, SMALL_MEMORY, UnitEncoder, take_runs, text_blocks

#: Split pattern that belongs to the published rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SPLIT = regex.compile(SPLIT_PATTERN)
_SPACE_PAIR = regex.compile(r"\s ")
#: Documents whose decoded bytes are handed on together.
_DECODED = 1000


def token_ranks(rank_file: bytes) -> dict[bytes, int]:
    """The tokens of a rank file with their ranks, which are their ids."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines()) if a}


class MergeTable:
    """The tokens of a rank file: two tokens merge if what they spell is a token, by its rank."""

    def __init__(self, rank_file: bytes):
        ranks = self.ranks = token_ranks(rank_file)
        self.merges = PairMerges({(ranks[t[:i]], ranks[t[i:]]): (rank, rank) for t, rank in ranks.items()
                                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks})
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.units = UnitEncoder(self.encode_units, SMALL_MEMORY)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in order and the number of ids of each piece."""
        symbols = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        return self.merges.encode(symbols, np.fromiter(map(len, pieces), np.int64, len(pieces)))

    def encode_units(self, units: list) -> tuple[np.ndarray, np.ndarray]:
        """Ids of runs of text: a string stands for itself after a space, bytes for their own text."""
        # Spaced units are split as one text: pieces that begin with a space are where units begin.
        spaced = [i for i, u in enumerate(units) if u and isinstance(u, str)]
        others = [i for i, u in enumerate(units) if not u or isinstance(u, bytes)]
        found = _SPLIT.findall("".join([" " + units[i] for i in spaced]))
        begins = np.flatnonzero(np.fromiter((p[0] == " " for p in found), bool, len(found)))
        sizes = np.zeros(len(units), np.int64)
        sizes[spaced] = np.diff(begins, append=len(found))
        for i in others:
            cut = _SPLIT.findall(units[i].decode()) if isinstance(units[i], bytes) else [" "]
            found.extend(cut)
            sizes[i] = len(cut)
        pieces: dict[str, int] = {}
        at = np.fromiter((pieces.setdefault(p, len(pieces)) for p in found), np.int64, len(found))
        order = np.array(spaced + others, np.int64)
        begins = np.empty(len(units), np.int64)
        begins[order] = np.cumsum(sizes[order]) - sizes[order]
        at = take_runs(at, begins, sizes)
        raw = [p.encode() for p in pieces]
        whole = np.fromiter((self.ranks.get(p, -1) for p in raw), np.int64, len(raw))
        values, counts = self.encode_pieces([b"" if w >= 0 else p for p, w in zip(raw, whole.tolist())])
        values, starts = np.concatenate([values, whole]), np.cumsum(counts) - counts
        starts = np.where(whole >= 0, len(values) - len(whole) + np.arange(len(whole)), starts)
        counts = np.where(whole >= 0, 1, counts)
        ends = np.concatenate([[0], np.cumsum(counts[at])])
        edges = np.append(0, np.cumsum(sizes))
        return take_runs(values, starts[at], counts[at]), np.diff(ends[edges])


class TokenBytes:
    """What each id of a rank file stands for: all that decoding needs."""

    def __init__(self, rank_file: bytes):
        ranks = token_ranks(rank_file)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.counts = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.counts) - self.counts
        self.joined = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return take_runs(self.joined, self.starts[ids], self.counts[ids]).tobytes()


def text_units(text: str) -> list:
    """Cut a text before spaces that follow a non-space: the split pattern never crosses those.

    Texts with a space after other white space are cut into the pattern's own pieces instead.
    """
    if _SPACE_PAIR.search(text):
        return [p.encode() for p in _SPLIT.findall(text)]
    units: list = text.split(" ")
    units[0] = units[0].encode()
    return units


@lru_cache(maxsize=2)
def merge_table(rank_file: bytes) -> MergeTable:
    """The table of a rank file, made once in each Python process."""
    return MergeTable(rank_file)


@lru_cache(maxsize=2)
def token_bytes(rank_file: bytes) -> TokenBytes:
    """The token bytes of a rank file, made once in each Python process."""
    return TokenBytes(rank_file)


def read_ranks(path: str) -> bytes:
    """The content of a rank file (a line for each token: base64 of its bytes, then its rank)."""
    with open(path, "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, rank_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode whole texts: one row (key, ids) for each row of ``docs``, repeated rows included.

    A null or empty text has no ids. Other columns are left out. ``rank_file`` is read on Spark's
    driver and broadcast (under a megabyte).
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = merge_table(ranks.value)
        for part, texts in text_blocks(batches, "text", SMALL_BLOCK):
            ids, counts = table.units.encode([text_units(t) for t in texts])
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(offsets, ids.astype(np.int32))], ["key", "ids"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode_documents(encoded: DataFrame, rank_file: str, key: str = "doc_id") -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for (null ids: no bytes)."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(ranks.value)
        for batch in (b.slice(i, _DECODED) for b in batches for i in range(0, len(b), _DECODED)):
            ids = batch.column(1)
            decoded = [table.decode(i.values.to_numpy(zero_copy_only=False)) if i.is_valid else b"" for i in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), ids, pa.array(decoded, pa.binary())], ["key", "ids", "decoded"])

    rows = encoded.select(F.col(key).alias("key"), "ids")
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(decode, f"key {kind}, ids array<int>, decoded binary").withColumnRenamed("key", key)


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas, in lower-case hex."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)
