import random
import re

import xxhash

from hangar.llm import simhash
from hangar.llm.components import connected_components, star


def slow_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(items):
    """Smallest key reachable, by comparing all pairs."""
    label = {i: i for i in range(len(items))}
    changed = True
    while changed:
        changed = False
        for i, (_, a) in enumerate(items):
            for j, (_, b) in enumerate(items):
                if (a ^ b).bit_count() <= 2 and label[j] < label[i]:
                    label[i], changed = label[j], True
    least = {}
    for i, (key, _) in enumerate(items):
        least[label[i]] = min(least.get(label[i], key), key)
    return {key: least[label[i]] for i, (key, _) in enumerate(items)}


def test_fingerprint_matches_its_definition(monkeypatch):
    texts = ["", " \n", "One", "One two", "A b C d\x0be f É g", "x y z " * 40, "tie a b c"]
    assert [simhash.fingerprint(t) for t in texts] == [slow_fingerprint(t) for t in texts]
    monkeypatch.setattr(simhash, "_PART_BYTES", 7)
    assert [simhash.fingerprint(t) for t in texts] == [slow_fingerprint(t) for t in texts]


def test_links_find_every_group_in_small_and_crowded_variants(spark):
    rnd = random.Random(3)
    values = {rnd.getrandbits(64) for _ in range(60)}
    for base in list(values)[:12]:  # a chain of near values
        for _ in range(4):
            base ^= 1 << rnd.randrange(64) | 1 << rnd.randrange(64)
            values.add(base)
    centre = rnd.getrandbits(64)  # a family that crowds one half's variants
    values |= {centre ^ (1 << rnd.randrange(32)) ^ (1 << rnd.randrange(32)) ^ (1 << rnd.randrange(32)) for _ in range(150)}
    items = list(enumerate(values))
    frame = spark.createDataFrame([(k, v - (v >> 63 << 64)) for k, v in items], "k long, fingerprint long")
    roots = connected_components(simhash.near_links(frame.select("fingerprint"))).toDF("fingerprint", "root")
    rows = frame.join(roots, "fingerprint", "left").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.root if r.root is not None else r.fingerprint, []).append(r.k)
    assert {k: min(g) for g in groups.values() for k in g} == slow_components(items)


def test_variants_never_pass_through_the_driver(spark):
    values = spark.range(200).selectExpr("id AS fingerprint")
    for found in (simhash.shared_variants(values), simhash.near_links(values), simhash.near_links(values, 1)):
        assert found.collect()
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_groups_never_pass_through_the_driver(spark):
    docs = spark.range(60).selectExpr("id AS doc_id", "concat('some text about number ', id DIV 2) AS text")
    pairs = spark.range(60).selectExpr("id AS node", "id DIV 2 AS other")
    for found in (simhash.near_duplicates(docs), star(pairs)):
        assert len(found.collect()) == 60
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_documents_with_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(5, long, 1), (3, long + " end", 1), (9, None, 1), (8, "", 1), (4, "alone here", 1), (4, "alone here", 1), (None, long, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == 7
    near = (slow_fingerprint(long) ^ slow_fingerprint(long + " end")).bit_count() <= 2
    want = {5: 3 if near else 5, 3: 3, 9: 8, 8: 8, 4: 4, None: 3 if near else 5}
    assert {r.doc_id: r.component_id for r in got} == want
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_real_documents_match_all_pairs(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {r.doc_id: slow_fingerprint(r.text) for r in docs.collect()}
    assert {k: v[0] % 2 ** 64 for k, v in got.items()} == prints
    assert {k: v[1] for k, v in got.items()} == slow_components(list(prints.items()))
