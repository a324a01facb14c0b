"""Turn raw documents into packed training sequences, one stored stage after another.

``STAGES`` lists (name, function); each function takes the session, the documents the stage before
it kept, and the folder of tables, and returns the documents it keeps, changed as it sees fit. The
last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangar.llm import packing, personal, quality, queries, simhash, suffixes, units
from hangar.session import new_workspace

KEEP_SCORE = 0.7


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose quality score reaches ``KEEP_SCORE``."""
    model = queries.quality_model(docs, queries.table(spark, root, "labels"))
    score = _unused(docs, "quality")
    return quality.with_scores(docs, model, name=score).where(F.col(score) >= KEEP_SCORE).drop(score)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of every group of near copies.

    Of rows that repeat an id and its text one stays; documents without an id all stay. The ids to
    keep are nearly as many as the documents, so they are joined by sort-merge and not broadcast.
    """
    groups = simhash.near_duplicates(docs, words=3, max_distance=2)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    code, before = _unused(docs, "code"), _unused(docs, "before")
    same_id = Window.partitionBy("doc_id").orderBy(code)
    kept = (docs.hint("merge").join(first, "doc_id", "left_semi").withColumn(code, F.xxhash64("text"))
            .withColumn(before, F.lag(code).over(same_id)).where(F.col(before).isNull() | (F.col(before) != F.col(code))))
    return kept.select(*docs.columns).unionAll(docs.where("doc_id IS NULL"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document without the passages of 100 bytes or more that occurred earlier.

    Characters that a passage cuts in two go with it. A text that only repeats others becomes empty.
    """
    renamed = {column: f"own_{column}" for column in docs.columns}  # so that none is called like an added one
    found = suffixes.without_repeats(docs.withColumnsRenamed(renamed), 100, "own_text", "own_doc_id", whole_characters=True)
    left = F.when(F.col("n_removed") > 0, F.col("kept_data").cast("string")).otherwise(F.col("own_text"))
    kept = found.withColumn("own_text", left).select(*renamed.values()).withColumnsRenamed({new: old for old, new in renamed.items()})
    return _with_text(kept, F.col("text"), docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document with personal data replaced by its kind in brackets."""
    spans = _unused(docs, "spans")
    found = personal.with_spans(docs, personal.fit(docs), name=spans)
    return _with_text(found, personal.redact(F.col("text"), F.col(spans)), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents with their token ids and their places in sequences of 4096 tokens."""
    pieces = packing.token_pieces(docs, queries.tokenizer_file("word_bpe_49k.json"), capacity=4096,
                                  block=units.SMALL_BLOCK, memory=units.SMALL_MEMORY)
    return packing.pack(pieces, docs.count(), capacity=4096, group=packing.GROUP_WITH_IDS)


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def _with_text(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*columns) if "n_chars" in columns else changed.select(*columns)


STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", remove_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; each result is stored and read again."""
    docs = queries.table(spark, root, "documents")
    workspace = new_workspace(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{workspace}/{number}_{name}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
