"""Jobs over a folder of tables: each applies one operator to its whole table.

Every function takes the session and the folder that holds ``<table>.parquet``, and returns one
row for each document, page, piece or neighbour with digests of the operator's output, so that
results can be compared without storing texts twice. Tokenizer files are read from the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar.llm import bpe, chat, lattice, neighbours, packing, personal, quality, repair, simhash, sketch, suffixes, trie, warc
from hangar.session import new_workspace


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the tables below ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder with tokenizer vocabularies."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary and decode it again."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode_documents(table(spark, root, "documents"), ranks)
    return bpe.decode_documents(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), bpe.ids_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    found = simhash.near_duplicates(table(spark, root, "documents"), words=3, max_distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def is_held_out(key: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by checksum of the id."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The quality vote, learnt from the labels that are not held out."""
    known = labels.where(~is_held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return quality.fit(docs, known)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = table(spark, root, "documents")
    model = quality_model(docs, table(spark, root, "labels"))
    return quality.with_scores(docs, model, keep=["doc_id"]).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def conversation_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text), read them back and digest each one."""
    formatted = chat.format_turns(turns.withColumn("parts", chat.text_parts(F.col("text"))))
    return chat.conversation_digests(chat.read_turns(formatted))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives in the shared folder and read the records back."""
    path = new_workspace(spark, "archives")
    warc.write_archives(table(spark, root, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that occurred earlier."""
    return suffixes.without_repeats(table(spark, root, "documents").select("doc_id", "text"), 100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_data", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of personal data in every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = personal.with_spans(docs, personal.fit(docs)).select("doc_id", "spans")
    base = F.filter("spans", lambda s: s["rank"] < len(personal.PATTERNS))
    kinds = {f"n_{kind}": rank for rank, kind in enumerate(personal.PATTERNS)}

    def count(rank: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")

    return found.select("doc_id", *[count(rank).alias(name) for name, rank in kinds.items()],
                        F.sha2(personal.as_text(base), 256).alias("base_sha256"), personal.as_text(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens."""
    docs = table(spark, root, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=1)
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "slot")
    return packing.pack(narrow, docs.count(), capacity=4096)


def edit_likeness(edits: DataFrame) -> DataFrame:
    """Fingerprints of texts and edited texts, and how alike they and following texts seem.

    ``edits`` has doc_id, text, edited and following (three texts in each row).
    """
    found = sketch.with_sketches(edits, {"own": "text", "other": "edited", "next": "following"})
    return found.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        sketch.as_text(F.col("own")).alias("fingerprint"), sketch.as_text(F.col("other")).alias("edited_fingerprint"),
        sketch.resemblance(F.col("own"), F.col("other")).alias("near_edited"),
        sketch.resemblance(F.col("own"), F.col("next")).alias("near_next"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), count=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors that link at a cosine of 0.9 or more, and the one to keep of each group."""
    found = lattice.linked_vectors(table(spark, root, "embeddings"), linked=0.9)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What conversations (conv_id, turn, role, text) begin with in common, a row for each distinct beginning."""
    nodes, ends = trie.prefix_trie(turns, conversations)
    return nodes.join(trie.joined_digests(ends, "node", "conv_id"), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", trie.empty_digest()).alias("ends_sha256"))


def structure_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults of conversations (conv_id, turn, role, text), their cheapest repairs, and digests of the repaired turns."""
    found = repair.repaired_conversations(turns, conversations)
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return found.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n").cast("binary"), 256)).drop("repaired")
