import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hangar.llm import trie


def naive(conversations):
    """Rows of the trie over {conv_id: [(role, text), ...]}, by listing every prefix."""
    members, ends = defaultdict(set), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
        ends[tuple(turns)].append(conv)
    rows = set()
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        leaves = [p for p in below if not any(q[:-1] == p and q for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        joined = ",".join(map(str, sorted(ends[prefix])))
        rows.add((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs),
                  sum(len(p) == len(prefix) + 1 for p in below), len(leaves), saved, hashlib.sha256(joined.encode()).hexdigest()))
    return rows


def built(spark, conversations, listed=None):
    turns = [(c, i, r, t) for c, rows in conversations.items() for i, (r, t) in enumerate(rows)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    nodes, ends = trie.prefix_trie(table, listed)
    found = nodes.join(trie.joined_digests(ends, "node", "conv_id"), "node", "left").withColumn("sha256", F.coalesce("sha256", trie.empty_digest()))
    rows = [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.sha256) for r in found.collect()]
    assert len(rows) == len({*rows}) or listed is None
    return {*rows}


@pytest.mark.parametrize("tree_keys, piece", [(20_000, 50_000), (3, 2), (1, 1)])
def test_trie_matches_listed_prefixes(spark, monkeypatch, tree_keys, piece):
    monkeypatch.setattr(trie, "TREE_KEYS", tree_keys)
    monkeypatch.setattr(trie, "PIECE_IDS", piece)
    made = random.Random(4)
    words = ["yes", "no thanks", "tell me more", ""]  # invented turns
    conversations = {c: [(made.choice(["user", "assistant"]), made.choice(words)) for _ in range(made.randrange(1, 5))] for c in range(120)}
    conversations |= {c: [("system", "be brief"), ("user", f"question {c}")] for c in range(200, 330)}  # one node with many children
    conversations |= {c: [("system", "be brief")] * 3 for c in range(400, 430)}
    assert built(spark, conversations) == naive(conversations)


def test_node_layouts_grow():
    root = trie.RadixNode(b"")
    made = random.Random(1)
    for n, byte in enumerate(made.sample(range(256), 256), 1):
        trie.insert(root, bytes([byte, 7, 7]), byte)
        assert len(root.below()) == n
        assert (root.bytes is None) == (n > 48) and (root.bytes is None or (len(root.bytes) == 256) == (n > 16))
    assert [root.child(b).value for b in range(256)] == [*range(256)]
    trie.insert(root, bytes([5, 7]), "upper")
    trie.insert(root, bytes([5, 8]), "beside")
    assert root.child(5).path == bytes([5]) and root.child(5).child(7).value == "upper" and root.child(5).child(7).child(7).value == 5


def test_conversations_without_turns_nulls_and_repeats(spark):
    rows = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, None, None, None), (2, 1, "user", "x y"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame([(*r, "k") for r in rows], "conv_id long, turn long, role string, text string, path string")
    nodes, ends = trie.prefix_trie(turns, spark.createDataFrame([(1,), (9,), (8,), (None,)], "conv_id long"))
    got = sorted((r.depth, r.conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in nodes.collect())
    assert got == [(0, 1, 4, 2, 2, 0), (1, 1, 1, 1, 1, 0), (1, 2, 1, 1, 1, 0), (2, 1, 1, 0, 1, 0), (2, 2, 1, 0, 1, 0)]
    root = nodes.where("depth = 0").first().node
    assert sorted(r.conv_id for r in ends.collect() if r.node == root) == [8, 9]
    empty, _ = trie.prefix_trie(turns.limit(0))
    assert empty.count() == 0
    alone, _ = trie.prefix_trie(turns.limit(0), spark.createDataFrame([(3,)], "conv_id long"))
    assert [(r.conv_id, r.n_convs, r.n_children, r.n_leaves) for r in alone.collect()] == [(3, 1, 0, 1)]
