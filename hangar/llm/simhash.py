"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

Two fingerprints at a distance of two or less, cut into two halves, have one half that differs in
at most one bit. Every half is therefore indexed under its 32 one-wildcard variants (the half with
one bit left out): fingerprints that share a variant are joined and their full distance is checked.
A family of near copies can fill one variant with very many fingerprints. Those fingerprints are
indexed under themselves and their 64 one-bit changes instead: two of them are within two bits just
when they share such a value, so linking each to the smallest of its value joins the same groups
without forming pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.llm.components import connected_components
from hangar.llm.units import text_blocks
from hangar.session import checkpoint_root

BITS = 64
HALF = BITS // 2
#: Fingerprints under one variant up to which they are compared in pairs.
PAIRED = 16
_PART_BYTES = 4_000_000
_SPACE = re.compile(rb"[\x20\x09-\x0d]")


def _word_parts(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists that stay small for a very long text."""
    start = 0
    while len(data) - start > _PART_BYTES and (cut := _SPACE.search(data, start + _PART_BYTES)):
        yield data[start:cut.start()].split()
        start = cut.end()
    yield data[start:].split()


def fingerprint(text: str, words: int = 3, seed: int = 42) -> int:
    """SimHash of the text's word shingles: a bit is set if it is in over half of their hashes.

    ASCII letters are lower-cased and words end at ASCII white space. Fewer words than a shingle
    has make one shingle of all; no words give zero.
    """
    ones, total, carried = np.zeros(BITS, np.int64), 0, []
    digest = xxhash.xxh64_intdigest

    def add(hashes: list[int]) -> None:
        nonlocal total
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones[:] += np.add.reduce(bits, axis=0, dtype=np.int32)
        total += len(hashes)

    for part in _word_parts(text.encode().lower()):
        part = carried + part
        if len(part) >= words:
            joined = b" ".join(part)
            ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1)
            starts = np.concatenate([[0], ends[:-words]])
            add([digest(joined[a:b], seed) for a, b in zip(starts.tolist(), (ends[words - 1:] - 1).tolist())])
            carried = part[len(part) - words + 1:]
        else:
            carried = part
    if not total and carried:
        add([digest(b" ".join(carried), seed)])
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 3) -> DataFrame:
    """(key, fingerprint as a signed long) of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, "text"):
            found = np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found)], ["key", "fingerprint"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, fingerprint long").withColumnRenamed("key", key)


def shared_variants(values: DataFrame) -> DataFrame:
    """(variant, fingerprint, n) for every one-wildcard variant that n > 1 of the distinct fingerprints have.

    Spark estimates rows after an ``explode`` by those before it. So the few bytes of fingerprints are spread
    over all shuffle partitions first, and here and in :func:`near_links` joins are hinted as sort-merge
    joins: else very many variants are made in one task and sent through the driver as a small table.
    """
    values = values.repartition(int(values.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    value = F.col("fingerprint")
    halves = (value.bitwiseAND(F.lit(2 ** HALF - 1)), F.shiftrightunsigned(value, HALF))
    variants = F.array(*[
        half.bitwiseAND(F.lit(~(1 << bit))) + F.lit((side * HALF + bit) << HALF)
        for side, half in enumerate(halves) for bit in range(HALF)])
    indexed = values.select("fingerprint", F.explode(variants).alias("variant"))
    shared = indexed.groupBy("variant").agg(F.count("*").alias("n")).where("n > 1")
    return indexed.hint("merge").join(shared, "variant")


def near_links(values: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``max_distance`` bits."""
    if max_distance not in (1, 2):
        raise ValueError("max_distance is 1 or 2")
    value = F.col("fingerprint")
    indexed = shared_variants(values).checkpoint()

    few = indexed.where(F.col("n") <= PAIRED)
    pairs = (few.selectExpr("variant", "fingerprint AS a").hint("merge").join(few.selectExpr("variant", "fingerprint AS b"), "variant")
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
             .select("a", "b"))

    many = indexed.where(F.col("n") > PAIRED).select("fingerprint").distinct()
    signed = [(1 << bit) - (1 << BITS if bit == BITS - 1 else 0) for bit in range(BITS)]
    changed = F.array(value, *[value.bitwiseXOR(F.lit(bit)) for bit in signed])
    if max_distance == 1:  # a value itself must be one of the two
        near = many.select(value.alias("a"), F.explode(changed).alias("b"))
        stars = near.hint("merge").join(many.select(value.alias("b")), "b").where("a != b").select("a", "b")
    else:
        near = many.select(value.alias("a"), F.explode(changed).alias("value"))
        least = near.groupBy("value").agg(F.min("a").alias("b"))
        stars = near.hint("merge").join(least, "value").where("a != b").select("a", "b")
    return pairs.unionAll(stars).distinct()


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 3,
                    max_distance: int = 2) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest key reachable over links between fingerprints that differ in
    at most ``max_distance`` bits. Equal fingerprints are linked, those of empty and null texts
    (zero) included. Repeated rows are kept; a group with null keys only has a null component.

    Every table here grows with ``docs``, so all joins are sort-merge joins: a broadcast would collect
    one side in Spark's driver.
    """
    checkpoint_root(docs.sparkSession)
    found = fingerprints(docs, text, key, words).checkpoint()
    values = found.groupBy("fingerprint").agg(F.min(key).alias("least"))
    roots = connected_components(near_links(values, max_distance)).toDF("fingerprint", "root")
    rooted = values.hint("merge").join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.hint("merge").join(least, "root").select("fingerprint", "component_id")
    return found.hint("merge").join(groups, "fingerprint").select(key, "fingerprint", "component_id")
