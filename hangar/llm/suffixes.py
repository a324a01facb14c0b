"""Remove passages that occurred earlier in the corpus, by merging sorted runs of suffixes.

A byte goes if a string of ``length`` bytes that covers it also starts earlier. Sorting every suffix
of a corpus would move each byte a hundred times, so the suffix array is sparse: of every window of
``length`` bytes, its smallest 24-byte piece (by hash) is the anchor, and the windows around an
anchor are one stretch of text. Equal windows have equal anchors, so stretches whose anchor occurs
once are dropped before any text moves. The others are sorted in each task into front-coded runs (the
length of the prefix shared with the string before, and the rest), exchanged by anchor, and merged by
a loser tree that compares two strings only beyond the prefix they are known to share. A stretch
takes over the windows in the prefix it shares with the one before it; only those beyond are new and
looked up among the stretches that are aligned otherwise.

A passage that very many documents share does not fill one task. Pieces that many documents hold are
anchors only of windows without a rarer piece. Such windows lie inside the passage, so their stretches
are equal in all documents, and of equal stretches in a run only the earliest is exchanged: the others
are known to repeat it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECE = 24
_BLOCK_BYTES = 2_000_000
#: Documents looked at for each bucket to find common pieces: one in as many documents as there are buckets.
_SAMPLED = 8
_LAST = 2 ** 63 - 1
_TABLE = np.random.default_rng(11).integers(0, 2 ** 64, 256, np.uint64)
_STEP = 0x9E3779B97F4A7C15
_UNSTEP = pow(_STEP, -1, 2 ** 64)


def piece_codes(data: np.ndarray) -> np.ndarray:
    """63-bit hashes of all pieces of a text of at least ``PIECE`` bytes."""
    codes = _TABLE[data]  # of single bytes, then of 2, 4 and 8, and of three times 8
    for width in (1, 2, 4):
        codes = codes[:-width] * np.uint64(_STEP ** width % 2 ** 64) + codes[width:]
    step = np.uint64(_STEP ** 8 % 2 ** 64)
    codes = (codes[:-16] * step + codes[8:-8]) * step + codes[16:]
    codes ^= codes >> np.uint64(31)
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(29)
    return codes >> np.uint64(1)


def anchored_stretches(data: np.ndarray, length: int, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(code of the anchor, first window, last window) of every stretch of a text's bytes.

    Every window of ``length`` bytes is in one stretch, and what its anchor is depends on its bytes only.
    ``common`` tells for the first 22 bits of a piece's code whether it comes after all others.
    """
    n = len(data) - length + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = piece_codes(data)
    if common is not None:
        codes |= common[codes >> np.uint64(41)].astype(np.uint64) << np.uint64(63)
    low = np.uint64(2 ** 24 - 1)
    least = codes & ~low | np.arange(len(codes), dtype=np.uint64)  # ties go to the first place
    span, width = length - PIECE + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    anchors = (least & low).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    return codes[anchors[first]].view(np.int64), first, np.append(first[1:], n) - 1


def _parts(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a long text that overlap so that every window is in one of them."""
    for start in range(0, max(len(data) - length + 1, 1), _BLOCK_BYTES):
        yield start, data[start:start + _BLOCK_BYTES + length - 1]


def front_code(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Shared prefix with the string before, and the rest, of sorted strings."""
    shared, rest, last = [], [], b""
    for s in strings:
        h = common_prefix(last, s, 0)
        shared.append(h)
        rest.append(s[h:])
        last = s
    return shared, rest


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes need no comparison."""
    most = min(len(a), len(b))
    while known + 16 <= most and a[known:known + 16] == b[known:known + 16]:
        known += 16
    while known < most and a[known] == b[known]:
        known += 1
    return known


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, bytes, int]]:
    """Merge front-coded runs: yields (run, place in it, string, prefix shared with the last one).

    Each inner node of the tree keeps the loser of its match and how much it shares with the winner.
    Of two strings that follow the same one, that which shares more with it is smaller; only if both
    share as much, the bytes beyond are compared.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    place, text, known = [0] * size, [None] * size, [0] * size
    for r, (_, rest) in enumerate(runs):
        text[r] = rest[0] if rest else None

    def play(a: int, b: int) -> tuple[int, int]:
        if text[a] is None or text[b] is None:
            return (b, a) if text[a] is None else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        h = common_prefix(text[a], text[b], known[a])
        if text[a][h:h + 1] <= text[b][h:h + 1]:
            known[b] = h
            return a, b
        known[a] = h
        return b, a

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while text[best] is not None:
        string, at = text[best], place[best]
        yield best, at, string, known[best]
        shared, rest = runs[best]
        if at + 1 < len(rest):
            place[best], known[best] = at + 1, shared[at + 1]
            text[best] = string[:shared[at + 1]] + rest[at + 1]
        else:
            text[best] = None
        node = (size + best) >> 1
        while node:
            best, losers[node] = play(best, losers[node])
            node >>= 1


def repeated_windows(runs: list[tuple], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, first, last window) of windows that also start earlier, for the runs of one bucket.

    A run is (shared, rest, document order, document, first window), a list for each column.
    """
    named, fresh, order, document, first = [], [], [], [], []
    windows = np.zeros(0, np.int64)
    texts, at, count = [], 0, 0
    for run, i, string, shared in merge_runs([r[:2] for r in runs]):
        n = len(string) - length + 1
        kept = min(max(shared - length + 1, 0), len(windows), n)
        if kept < n:
            windows = np.concatenate([windows[:kept], np.arange(count, count + n - kept)])
            fresh.append((at + kept, n - kept))
            texts.append(string)
            at, count = at + len(string), count + n - kept
        else:
            windows = windows[:n]
        named.append(windows)
        for column, values in zip((order, document, first), runs[run][2:]):
            column.append(values[i])
    if not named:
        return (np.zeros(0, np.int64),) * 3
    data = _TABLE[np.frombuffer(b"".join(texts), np.uint8)]
    starts = np.concatenate([np.arange(s, s + n) for s, n in fresh])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * _powers(_STEP, len(data)))])
    codes = (sums[starts + length] - sums[starts]) * _powers(_UNSTEP, len(data))[starts]
    same = np.unique(codes, return_inverse=True)[1]

    sizes = np.fromiter(map(len, named), np.int64, len(named))
    group = same[np.concatenate(named)]
    begin = np.repeat(np.array(first), sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rank = np.repeat(np.array(order), sizes)
    by = np.lexsort((begin, rank, group))
    leads = np.flatnonzero(np.diff(group[by], prepend=-1))
    lead = np.repeat(by[leads], np.diff(leads, append=len(by)))
    again = np.zeros(len(by), bool)
    again[by] = (rank[by] > rank[lead]) | (begin[by] > begin[lead])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    opens = again & (~np.roll(again, 1) | (np.diff(owner, prepend=-1) != 0))
    closes = again & (~np.roll(again, -1) | (np.diff(owner, append=len(sizes)) != 0))
    return np.array(document)[owner[opens]], begin[opens], begin[closes]


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64."""
    found = np.ones(max(n, 1), np.uint64)
    found[1:] = np.uint64(base)
    return np.cumprod(found)[:n] if n else found[:0]


def common_pieces(docs: DataFrame, buckets: int, text: str = "text") -> np.ndarray | None:
    """Which pieces about one in ``buckets`` documents or more hold, judged by a sample; none: null.

    This only decides how evenly work is dealt: the repeats found are the same for any answer.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], 0
            for i, data in enumerate(batch.column(0)):
                for _, part in _parts(np.frombuffer(_bytes(data), np.uint8), PIECE):
                    if len(part) >= PIECE:
                        found.append(np.unique(piece_codes(part) >> np.uint64(32)))
                        size += len(part)
                if found and (size > _BLOCK_BYTES or i + 1 == len(batch)):
                    pieces, n = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(pieces.astype(np.int32)), pa.array(n.astype(np.int32))], ["piece", "n"])
                    found, size = [], 0

    share = min(1.0, _SAMPLED * buckets / max(docs.count(), 1))
    pieces = docs.select(text).sample(share, 7).mapInArrow(count, "piece int, n int")
    often = pieces.groupBy("piece").agg(F.sum("n").alias("n")).where(F.col("n") >= _SAMPLED)
    slots = often.select(F.shiftright("piece", 9).alias("slot")).distinct().toArrow()["slot"].to_numpy()
    if not len(slots):
        return None
    common = np.zeros(2 ** 22, bool)
    common[slots] = True
    return common


def sorted_runs(docs: DataFrame, length: int, text: str = "text") -> DataFrame:
    """Front-coded runs of the stretches that may repeat, a row for each run and bucket.

    Rows with a bucket below zero hold stretches that are known to repeat an earlier one of their run:
    their documents, first windows and, as sizes, the number of windows that follow the first.
    """
    spark = docs.sparkSession
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    common = spark.sparkContext.broadcast(common_pieces(docs, buckets, text))

    names, kinds = ["deal", "document", "again", "bucket", "first", "more"], [np.int64, np.int64, bool, np.int32, np.int32, np.int32]

    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches, dealt by anchor. Of those that a batch has more than once, one is dealt so for
        other tasks to meet; the rest are known to repeat and go by document, however many they are."""
        for batch in batches:
            found = []
            for document, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                for start, part in _parts(np.frombuffer(_bytes(data), np.uint8), length):
                    codes, first, last = anchored_stretches(part, length, common.value)
                    found.append((codes, np.full(len(codes), document), first + start, last - first))
            if found:
                codes, document, first, more = map(np.concatenate, zip(*found))
                _, lead, same, n = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
                again = n[same] > 1
                deal = np.where(again & (np.arange(len(codes)) != lead[same]), document, codes)
                columns = (deal, document, again, codes % buckets, first, more)
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(k)) for c, k in zip(columns, kinds)], names)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[int, list] = {}
        size = 0
        for batch in batches:
            for row in range(len(batch)):
                document, order = batch["document"][row].as_py(), batch["order"][row].as_py()
                data = _bytes(batch[text][row])
                stretches = batch["stretches"][row].values.flatten()
                for bucket, first, more in zip(*(c.to_pylist() for c in stretches)):
                    runs.setdefault(bucket, []).append((data[first:first + more + length], order, first, document))
                    size += more + length + 100
                if size > 16 * _BLOCK_BYTES:
                    yield _run_batch(runs, length, buckets)
                    runs, size = {}, 0
        if runs:
            yield _run_batch(runs, length, buckets)

    found = docs.select("document", text).mapInArrow(
        anchor, "deal long, document long, again boolean, bucket int, first int, more int")
    often = found.withColumn("n", F.count("*").over(Window.partitionBy("deal"))).where("again OR n > 1")
    stretches = often.groupBy("document").agg(F.collect_list(F.struct("bucket", "first", "more")).alias("stretches"))
    return docs.join(stretches, "document").mapInArrow(
        sort, "bucket int, shared array<int>, sizes array<int>, rest binary, orders array<long>, documents array<long>, firsts array<int>")


def repeated_spans(docs: DataFrame, length: int = 100, text: str = "text") -> DataFrame:
    """(document, spans) for rows with document, order and a text: arrays of first and last repeated windows.

    All columns of ``docs`` go along when texts are moved, so that a caller who joins the same rows
    with the result moves them only once.
    """

    def merge(rows: pa.Table) -> pa.Table:
        if rows["bucket"][0].as_py() < 0:
            document, first, more = (rows[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("documents", "firsts", "sizes"))
            return pa.Table.from_arrays([pa.array(c) for c in (document, first, first + more)], ["document", "first", "last"])
        runs = []
        for row in rows.to_pylist():
            joined, ends = zstandard.decompress(row["rest"]), np.cumsum(row["sizes"]).tolist()
            rest = [joined[a:b] for a, b in zip([0, *ends], ends)]
            runs.append((row["shared"], rest, row["orders"], row["documents"], row["firsts"]))
        return pa.Table.from_arrays([pa.array(c) for c in repeated_windows(runs, length)], ["document", "first", "last"])

    spans = sorted_runs(docs, length, text).groupBy("bucket").applyInArrow(merge, "document long, first long, last long")
    return spans.groupBy("document").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def _run_batch(runs: dict[int, list], length: int, buckets: int) -> pa.RecordBatch:
    rows, again = [], []
    for bucket, stretches in runs.items():
        stretches.sort()
        lead, kept = stretches[0], stretches[:1]
        for s in stretches:
            if s[0] != lead[0]:
                lead = s
                kept.append(s)
            elif s[1:3] > lead[1:3]:
                again.append((s[3], s[2], len(s[0]) - length))
            elif s != kept[-1]:  # another document with the same key and place
                kept.append(s)
        strings, orders, firsts, documents = map(list, zip(*kept))
        shared, rest = front_code(strings)
        rows.append((bucket, shared, list(map(len, rest)), zstandard.compress(b"".join(rest)), orders, documents, firsts))
    if again:
        documents, firsts, more = map(list, zip(*again))
        rows.append((-1 - documents[0] % buckets, [], more, b"", [], documents, firsts))
    kinds = [pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32())]
    names = ["bucket", "shared", "sizes", "rest", "orders", "documents", "firsts"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def without_repeats(docs: DataFrame, length: int = 100, text: str = "text", key: str = "doc_id",
                    whole_characters: bool = False) -> DataFrame:
    """Every row of ``docs`` with (kept_data, n_bytes, n_removed, n_spans): its text without repeats.

    Texts are UTF-8 bytes (null: none), and a string that reaches over two documents never matches.
    Earlier means a smaller key, or the same key and an earlier start; null keys come last. Strings
    are judged on the input. Rows that repeat a key and its text are judged alike, so none of them
    removes the other. ``kept_data`` may begin or end inside a character, unless ``whole_characters`` drops
    what a cut leaves of one. Columns called as
    these or as the working columns document, order, stretches and spans are left out; others stay.
    """
    added = {"kept_data", "n_bytes", "n_removed", "n_spans", "document", "order", "stretches", "spans"}
    kept = [c for c in docs.columns if c not in added]
    rows = docs.select(*kept, F.xxhash64(key, text).alias("document"), F.coalesce(F.col(key).cast("long"), F.lit(_LAST)).alias("order"))
    spans = repeated_spans(rows, length, text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for data, spans in zip(batch[text], batch["spans"]):
                results.append(_cut(_bytes(data), spans.as_py() or [], length, whole_characters))
            columns = [pa.array(c, k) for c, k in zip(zip(*results), [pa.binary(), pa.int64(), pa.int64(), pa.int64()])] \
                if results else [pa.array([], k) for k in (pa.binary(), pa.int64(), pa.int64(), pa.int64())]
            yield pa.RecordBatch.from_arrays([*[batch.column(i + 1) for i in range(len(kept))], *columns],
                                             [*kept, "kept_data", "n_bytes", "n_removed", "n_spans"])

    schema = rows.select(*kept).schema.add("kept_data", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return rows.join(spans, "document", "left").mapInArrow(cut, schema)


def _bytes(text: pa.StringScalar) -> bytes:
    """The UTF-8 bytes of a text; none if it is null."""
    return text.as_buffer().to_pybytes() if text.is_valid else b""


def _cut(data: bytes, windows: list[dict], length: int, whole_characters: bool) -> tuple[bytes, int, int, int]:
    """The bytes outside all windows, with the number of bytes, of removed ones and of their runs."""
    kept, at, removed, spans = [], 0, 0, 0
    for first, end in sorted((w["first"], w["last"] + length) for w in windows):
        if first > at or not spans:
            kept.append(data[at:first])
            spans += 1
            at = first
        removed += max(end - at, 0)
        at = max(at, end)
    kept.append(data[at:])
    if whole_characters and spans:
        kept = [part.decode(errors="ignore").encode() for part in kept]
    return b"".join(kept), len(data), removed, spans

