"""Prefix trie of conversations: which turns conversations begin with in common, and what sharing them saves.

A turn's id is a 16-byte digest of its role and text, most significant byte first, so a conversation is
a string of ids and equal conversations are one string. Strings are sorted over the cluster, and each
task turns its run into adaptive radix trees: nodes grow from a short list of bytes over an index to a
full table, and bytes without a branch stay in one node. Only depths where an id ends are nodes of the
trie. A node that reaches over several trees comes from each in part; all numbers are sums, because a
tree knows the string before it (what was counted already) and the one after it (what goes on).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar.session import checkpoint_root

ID_BYTES = 16
#: Strings in one tree, and ids joined into one piece for hashing. Both only bound memory.
TREE_KEYS, PIECE_IDS = 20_000, 50_000
#: Words end at ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
_PARTS = ["node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_PARTS_TYPE = "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


class RadixNode:
    """The bytes that lead to a node, what ends there, and its children by their first byte.

    Up to 16 children have their bytes in a list; up to 48 are found through an index of 256 places;
    more have a place each.
    """

    __slots__ = ("path", "value", "bytes", "children")

    def __init__(self, path: bytes, value=None):
        self.path, self.value = path, value
        self.bytes: bytearray | None = bytearray()
        self.children: list = []

    def _slot(self, byte: int) -> int:
        if self.bytes is None:
            return byte
        return self.bytes[byte] - 1 if len(self.bytes) == 256 else self.bytes.find(byte)

    def child(self, byte: int) -> RadixNode | None:
        slot = self._slot(byte)
        return self.children[slot] if slot >= 0 else None

    def put(self, node: RadixNode) -> None:
        """Set the child that begins with the first byte of the node's path."""
        byte = node.path[0]
        slot = self._slot(byte)
        if slot >= 0:
            self.children[slot] = node
            return
        if len(self.children) == 16 and len(self.bytes) == 16:
            index = bytearray(256)
            for n, b in enumerate(self.bytes, 1):
                index[b] = n
            self.bytes = index
        elif len(self.children) == 48:
            self.children = [self.children[n - 1] if n else None for n in self.bytes]
            self.bytes = None
            self.children[byte] = node
            return
        self.children.append(node)
        if len(self.bytes) == 256:
            self.bytes[byte] = len(self.children)
        else:
            self.bytes.append(byte)

    def below(self) -> list[RadixNode]:
        return self.children if self.bytes is not None else [c for c in self.children if c]


def insert(root: RadixNode, key: bytes, value) -> None:
    """Put a string into the tree below ``root``, whose own path is empty."""
    above, node, at = None, root, 0
    while True:
        path = node.path
        if not key.startswith(path, at):
            same = next((i for i, (a, b) in enumerate(zip(path, key[at:at + len(path)])) if a != b), len(key) - at)
            upper = RadixNode(path[:same])
            node.path = path[same:]
            upper.put(node)
            above.put(upper)
            node, path = upper, upper.path
        at += len(path)
        if at == len(key):
            node.value = value
            return
        above, node = node, node.child(key[at])
        if node is None:
            above.put(RadixNode(key[at:], value))
            return


def shared_turns(a: bytes | None, b: bytes) -> int:
    """How many turns two strings of ids begin with in common; -1 if there is no first string."""
    if a is None:
        return -1
    n = 0
    while n < min(len(a), len(b)) and a[n:n + ID_BYTES] == b[n:n + ID_BYTES]:
        n += ID_BYTES
    return n // ID_BYTES


def trie_parts(rows: list[tuple], before: bytes | None, after: bytes | None) -> Iterator[tuple]:
    """What a sorted run of strings adds to each node of the trie, as rows of ``_PARTS``.

    ``rows`` are (string, conversations, smallest id, words of each turn); ``before`` and ``after`` are the
    neighbouring strings outside the run.
    """
    root = RadixNode(b"")
    known = shared_turns(before, rows[0][0])  # turns of the first string whose nodes an earlier run counts
    for n, row in enumerate(rows):
        insert(root, row[0], (n, row, n < len(rows) - 1 or after is None or not after.startswith(row[0])))

    order, stack = [], [(root, 0, hashlib.md5(), None)]
    while stack:  # from the root down: digests of all prefixes where an id ends
        node, start, digest, parent = stack.pop()
        digest, names, at = digest.copy(), [], 0
        end = start + len(node.path)
        for depth in range(-(-(start + (node is not root)) // ID_BYTES) * ID_BYTES, end + 1, ID_BYTES):
            digest.update(node.path[at:depth - start])
            at = depth - start
            names.append((depth // ID_BYTES, digest.digest(), parent))
            parent = names[-1][1]
        digest.update(node.path[at:])
        order.append((node, names))
        stack.extend((child, end, digest, parent) for child in node.below())

    totals: dict[int, tuple] = {}
    for node, names in reversed(order):  # from the leaves up
        below = [totals.pop(id(child)) for child in node.below()]
        count, least, leaves, saved, tops = 0, None, 0, 0, 0
        first, words = False, None
        for n, smallest, leaf, tokens, top, is_first, turn_words in below:
            count, leaves, saved, tops = count + n, leaves + leaf, saved + tokens, tops + top
            least = smallest if least is None else min(least, smallest)
            first, words = first or is_first, turn_words
        if node.value is not None:
            number, (_, n, smallest, turn_words), may_end = node.value
            count, least = count + n, smallest if least is None else min(least, smallest)
            first, words = first or number == 0, turn_words
            leaves += not below and may_end
        for depth, name, parent in reversed(names):
            new = not (first and depth <= known)
            if depth:
                saved += (count - new) * words[depth - 1]
            yield name, parent, depth, least, count, tops, leaves, saved
            tops = int(new)
        totals[id(node)] = (count, least, leaves, saved, tops, first, words)


def _turn_paths(turns: DataFrame, conversations: DataFrame | None, conv: str, order: str) -> DataFrame:
    """(conv_id, path, words): the string of turn ids of each conversation and the words of its turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    named = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), 1, 2 * ID_BYTES)
    rows = turns.select(F.col(conv).cast("long").alias("conv_id"), F.struct(
        F.col(order).alias("turn"), role.alias("role"), named.alias("name"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("row"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv).cast("long").alias("conv_id")), allowMissingColumns=True)
    paths = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return paths.select("conv_id", F.unhex(F.array_join("rows.name", "")).alias("path"), F.col("rows.words").alias("words"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id",
                order: str = "turn") -> tuple[DataFrame, DataFrame]:
    """The trie's nodes and where conversations end.

    Nodes: node (digest), parent (null at the root), depth in turns, conv_id (the smallest conversation that
    begins so), parent_conv_id, n_convs, n_children, n_leaves below it, and saved_tokens: the words that need
    no second processing if every node's last turn is kept, summed over its subtree. Ends: (node, conv_id).

    ``turns`` has ``conv``, ``order``, role and text; nulls in role and text are empty, turns come by ``order``
    (nulls first), then role. ``conversations`` may name conversations without turns; they end at the root.
    Turns without a conversation are left out. Without any conversation there are no nodes. Two keys of each task
    reach Spark's driver; a conversation takes 16 bytes a turn there.
    """
    checkpoint_root(turns.sparkSession)
    paths = _turn_paths(turns, conversations, conv, order).checkpoint()
    keys = paths.groupBy("path").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.first("words").alias("words"))
    keys = keys.repartitionByRange("path").sortWithinPartitions("path").checkpoint()

    def ends_of_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if len(batch):
                first, last = first or batch.column(0).slice(0, 1), batch.column(0).slice(len(batch) - 1)
        if first:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), first, last], ["task", "first", "last"])

    runs = sorted(map(tuple, keys.select("path").mapInArrow(ends_of_runs, "task long, first binary, last binary").collect()))
    before = {b[0]: bytes(a[2]) for a, b in zip(runs, runs[1:])}
    after = {a[0]: bytes(b[1]) for a, b in zip(runs, runs[1:])}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, rows = TaskContext.get().partitionId(), []
        previous = before.get(task)
        schema = pa.schema([pa.field(n, pa.binary() if n in ("node", "parent") else pa.int64()) for n in _PARTS])

        def parts(following: bytes | None) -> pa.RecordBatch:
            columns = zip(*trie_parts(rows, previous, following))
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if len(rows) >= TREE_KEYS:
                    yield parts(row[0])
                    previous, rows = rows[-1][0], []
                rows.append(row)
        if rows:
            yield parts(after.get(task))

    summed = keys.mapInArrow(build, _PARTS_TYPE).groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in _PARTS[4:]]).checkpoint()
    above = summed.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return summed.join(above, "parent", "left"), paths.select(F.unhex(F.md5("path")).alias("node"), "conv_id")


def joined_digests(rows: DataFrame, group: str, number: str) -> DataFrame:
    """(group, sha256) of each group's numbers in ascending order, in decimal and joined by commas.

    Numbers are sorted and joined in pieces over the cluster; the hash of a large group then reads pieces only.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, numbers = None, []

        def piece() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"group": pa.array([current], pa.binary()), "first": [numbers[0]],
                                               "ids": [",".join(map(str, numbers))]})

        for batch in batches:
            done = []
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if numbers and (name != current or len(numbers) >= PIECE_IDS):
                    done.append(piece())
                    numbers = []
                current = name
                numbers.append(value)
            yield from pa.Table.from_batches(done).combine_chunks().to_batches() if done else []
        if numbers:
            yield piece()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            names, digests = [], []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if state and name == current:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    names.append(current)
                    digests.append(state.hexdigest())
                current, state = name, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(digests, pa.string())], ["group", "sha256"])
        if state:
            yield pa.RecordBatch.from_pydict({"group": pa.array([current], pa.binary()), "sha256": [state.hexdigest()]})

    ordered = rows.select(F.col(group).alias("group"), F.col(number).cast("long").alias("first"))
    pieces = ordered.repartitionByRange("group", "first").sortWithinPartitions("group", "first").mapInArrow(
        join, "group binary, first long, ids string")
    return pieces.repartition("group").sortWithinPartitions("group", "first").mapInArrow(
        digest, "group binary, sha256 string").withColumnRenamed("group", group)


def empty_digest() -> Column:
    """The SHA-256 of no text."""
    return F.lit(hashlib.sha256().hexdigest())
