"""Pack tokenized documents into training sequences of a fixed length by best-fit decreasing.

Documents are tokenized and cut into pieces of at most one sequence. Pieces that fill a sequence
are one; the others, at most one a document, are dealt evenly into groups of bounded size. Within a
group the longest piece goes first, into the open sequence with the least room that still holds it.
A segment tree over the possible remaining capacities finds that sequence in logarithmic time. A
group leaves about one sequence part-filled, so the loss is one in the thousands a group fills.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hangar.llm.merges import PairMerges
from hangar.llm.units import BLOCK_CHARS, MEMORY_UNITS, UnitEncoder, take_runs, text_blocks

#: Pieces in a group when each row also carries its token ids, and when rows are narrow.
GROUP_WITH_IDS, GROUP_NARROW = 10_000, 100_000
_ALONE = 1024


class WordTokenizer:
    """A lower-casing BPE tokenizer with word ends, for text that is cut at blanks and new lines.

    White space is never part of its tokens, so every distinct word is encoded once. Texts are first cut
    at the vocabulary's added tokens, which have ids of their own.
    """

    def __init__(self, content: str, memory: int = MEMORY_UNITS):
        spec = json.loads(content)
        model, vocabulary = spec["model"], spec["model"]["vocab"]
        suffix = model["end_of_word_suffix"]
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "| ")
        self.normalizer = Tokenizer.from_str(content).normalizer
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = PairMerges({(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
                                  for rank, (a, b) in enumerate(merges)})
        letters = self._byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters], np.int64)
        self.last = np.array([vocabulary[c + suffix] for c in letters], np.int64)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("added tokens that depend on the text around them are not supported")
        self.cuts = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.units = UnitEncoder(self._encode_words, memory)

    @staticmethod
    def _byte_letters() -> list[str]:
        """The letter that stands for each byte: itself if printable, else the next free one from 256."""
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        letters = [chr(b if b in printable else next(others)) for b in range(256)]
        if {*letters} != {*ByteLevel.alphabet()}:
            raise ValueError("the tokenizer library uses another byte alphabet")
        return letters

    def _normalized(self, word: str) -> str:
        try:
            word.encode("latin-1")
            return word.lower()  # the same for these letters, and much faster
        except UnicodeEncodeError:
            return self.normalizer.normalize_str(word).replace(" ", "\t")

    def _words(self, text: str) -> list[str]:
        """The words of a text; an added token is one."""
        if not any(token in text for token in self.added):
            return text.replace("\n", " ").split(" ")
        parts = self.cuts.split(text)  # every second one is an added token
        return [word for i, part in enumerate(parts) for word in ([part] if i % 2 else part.replace("\n", " ").split(" "))]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        added = [i for i, word in enumerate(words) if word in self.added]
        values, counts = self._encode_ordinary(["" if word in self.added else word for word in words] if added else words)
        if added:
            values = np.insert(values, np.cumsum(counts)[added], [self.added[words[i]] for i in added])
            counts[added] = 1
        return values, counts

    def _encode_ordinary(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # One text of all words: a blank, which no token holds, comes after each of them.
        found = self.split.findall(" ".join([*map(self._normalized, words), ""]))
        pieces = {" ": 0}
        at = np.fromiter((pieces.setdefault(p, len(pieces)) for p in found), np.int64, len(found))
        ends = np.flatnonzero(at == 0)
        sizes, at = np.diff(ends, prepend=-1) - 1, at[at > 0] - 1
        del pieces[" "]
        edges = np.append(0, np.cumsum(sizes))
        raw = [p.encode() for p in pieces]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols, ends = self.inner[data], np.cumsum(sizes) - 1
        symbols[ends] = self.last[data[ends]]
        values, counts = self.merges.encode(symbols, sizes)
        total = np.concatenate([[0], np.cumsum(counts[at])])
        return take_runs(values, (np.cumsum(counts) - counts)[at], counts[at]), np.diff(total[edges])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, with no tokens put around them, and how many each text has."""
        return self.units.encode([self._words(t) for t in texts])


@lru_cache(maxsize=2)
def word_tokenizer(content: str, memory: int = MEMORY_UNITS) -> WordTokenizer:
    """The tokenizer of a file's content, made once in each Python process."""
    return WordTokenizer(content, memory)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                 text: str = "text", key: str = "doc_id", block: int = BLOCK_CHARS, memory: int = MEMORY_UNITS) -> DataFrame:
    """Tokenize whole documents, end each with ``end_id`` and cut them into pieces.

    Returns (key, piece from 0, start in the document's ids, length, ids as little-endian unsigned
    32-bit numbers, slot), a row for each piece. Only documents longer than ``capacity`` have more
    than one. A null text is empty and has the end id only; repeated rows are documents of their
    own. ``slot`` numbers the rows of a task. ``block`` (characters handled at a time) and ``memory``
    (words remembered) trade memory for speed.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, slot = word_tokenizer(content.value, memory), TaskContext.get().partitionId() * 7919
        for part, texts in text_blocks(batches, "text", block):
            ids, counts = tokenizer.encode(texts)
            edges = np.cumsum(counts)
            data = np.insert(ids, edges, end_id).astype("<u4")
            sizes = counts + 1
            begins = np.cumsum(sizes) - sizes
            pieces = -(-sizes // capacity)
            of = np.repeat(np.arange(len(sizes)), pieces)
            number = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = number * capacity
            length = np.minimum(sizes[of] - start, capacity)
            offsets = np.append(begins[of] + start, len(data)).astype(np.int32) * 4
            binary = pa.Array.from_buffers(pa.binary(), len(of), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(of)), pa.array(number.astype(np.int32)), pa.array(start),
                 pa.array(length), binary, pa.array(slot + np.arange(len(of)))],
                ["key", "piece", "start", "length", "ids", "slot"])
            slot += len(of)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, piece int, start long, length long, ids binary, slot long") \
        .withColumnRenamed("key", key)


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The sequence (from 0) and the offset in it for every length, longest first."""
    leaves = 1 << capacity.bit_length()
    filled = bytearray(2 * leaves)  # whether any open sequence has a capacity below this node
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, used = [0] * len(lengths), [0] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        node = leaves + lengths[i]
        while node > 1 and not filled[node]:  # up to a right neighbour that has one, then down its left side
            while node > 1 and node & 1:
                node >>= 1
            node = node + 1 if node > 1 else node
        if node > 1:
            while node < leaves:
                node = 2 * node + (not filled[2 * node])
            room = node - leaves
            chosen = open_at[room].pop()
            if not open_at[room]:
                while node and not (filled[2 * node] or filled[2 * node + 1] if node < leaves else 0):
                    filled[node] = 0
                    node >>= 1
        else:
            chosen, room, used = used, capacity, used + 1
        sequence[i], offset[i] = chosen, capacity - room
        room -= lengths[i]
        if room:
            open_at[room].append(chosen)
            node = leaves + room
            while node and not filled[node]:
                filled[node] = 1
                node >>= 1
    return sequence, offset


def pack(pieces: DataFrame, documents: int, capacity: int = 4096, group: int = GROUP_NARROW) -> DataFrame:
    """Add sequence_id and offset (from 0, without gaps) to every row of ``pieces``.

    ``pieces`` has the columns length and slot; others are carried along. ``documents`` bounds the
    number of pieces shorter than a sequence, and ``group`` how many of them one task packs.
    """
    groups = max(1, -(-documents // group))
    columns = [c for c in pieces.columns if c != "slot"]
    # Full pieces have a sequence each, so they stay in small groups of neighbours, numbered below zero.
    alone = -1 - F.shiftleft(F.spark_partition_id().cast("long"), 28) - F.floor(F.col("slot") / _ALONE)
    dealt = pieces.select(*columns, F.when(F.col("length") == capacity, alone).otherwise(F.col("slot") % groups).alias("pack_group"))

    def run(rows: pa.Table) -> pa.Table:
        number = rows["pack_group"][0].as_py()
        if number < 0:
            sequence, offset = np.arange(len(rows)) + number * _ALONE, np.zeros(len(rows), np.int64)
        else:
            chosen, offset = best_fit(rows["length"].to_pylist(), capacity)
            sequence = np.array(chosen, np.int64) + (number << 32)
        return rows.drop_columns(["pack_group"]).append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(offset, pa.int64()))

    schema = pieces.select(*columns).schema.add("sequence_id", "long").add("offset", "long")
    return dealt.groupBy("pack_group").applyInArrow(run, schema)
