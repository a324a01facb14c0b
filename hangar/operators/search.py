"""Ranked text search through a stored inverted index.

The index has a row for each word of each document, sorted by word, so a search reads only the parts
that hold its words. Documents are ranked by how often they have a word, how rare it is and how long they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: How fast repeats of a word stop counting, and how much a document's length matters.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words(text):
    """The lower-case words of a text: the longest runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))


def write_index(documents: DataFrame, path: str, key: str = "file_name", text: str = "text") -> None:
    """Store the index of ``documents`` below ``path``: postings (word, key, times) and the length of each document."""
    rows = documents.select(F.col(key).alias("key"), words(F.coalesce(text, F.lit(""))).alias("words"))
    rows.select("key", F.size("words").cast("bigint").alias("length")).write.mode("overwrite").parquet(f"{path}/documents")
    times = rows.select("key", F.explode("words").alias("word")).groupBy("word", "key").agg(F.count("*").alias("times"))
    times.repartitionByRange("word", "key").sortWithinPartitions("word").write.mode("overwrite").parquet(f"{path}/postings")


def search(spark: SparkSession, path: str, phrases: list[str], best: int = 10) -> DataFrame:
    """(phrase, rank, key, score) of the ``best`` documents for each phrase; one with any of its words matches.

    Equal scores are ranked by key. Repeated words of a phrase count once, and a phrase that nothing matches
    has no rows.
    """
    asked = spark.createDataFrame([(p,) for p in phrases], "phrase string").select(
        "phrase", F.explode(F.array_distinct(words(F.col("phrase")))).alias("word")).distinct()
    documents = spark.read.parquet(f"{path}/documents")
    total, mean = documents.agg(F.count("*"), F.avg("length")).first()
    wanted = [r.word for r in asked.select("word").distinct().collect()]  # as many as the phrases have
    found = spark.read.parquet(f"{path}/postings").where(F.col("word").isin(wanted))
    rare = found.groupBy("word").agg(F.count("*").alias("n")).select(
        "word", F.log(1 + (F.lit(total) - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("weight"))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean or 1.0)
    part = F.col("weight") * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * length)
    scores = found.join(rare, "word").join(documents, "key").join(asked, "word").groupBy("phrase", "key").agg(F.round(F.sum(part), 6).alias("score"))
    rank = F.row_number().over(Window.partitionBy("phrase").orderBy(F.desc("score"), "key"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= best).select("phrase", "rank", "key", "score")
