"""Document quality by a vote of the most similar labelled documents.

Documents become latent-semantic vectors: counts of hashed byte trigrams and of words said again
at once, weighted by how rare each is over all documents, and projected on the leading singular
directions of the labelled rows. The labelled vectors are few (a stated bound) and broadcast; each
document is compared with all of them in blocks, exactly, and its nearest ones vote with a weight
that grows with their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.llm.units import text_blocks

TRIGRAM_BITS = 12
TERMS = (1 << TRIGRAM_BITS) + 1
#: Weight of the repetition term beside trigram vectors of length 1, and the share of repeated words it needs.
REPEAT_WEIGHT, REPEAT_SHARE = 0.7, 0.2
_BLOCK = 256


def term_weights(text: str) -> np.ndarray:
    """Log counts of the text's hashed trigrams; last, whether words keep repeating."""
    found = np.zeros(TERMS, np.float32)
    if not text:
        return found
    data = np.frombuffer(text.encode() + b"  ", np.uint8).astype(np.uint32)
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
    found[:-1] = np.log1p(np.bincount(codes >> np.uint32(32 - TRIGRAM_BITS), minlength=TERMS - 1))
    words = text.split()
    found[-1] = sum(map(eq, words, words[1:])) > REPEAT_SHARE * len(words)
    return found


@dataclass(frozen=True)
class QualityModel:
    """Term weights, projection, and the labelled vectors (length 1) with their labels."""

    rarity: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = 15
    sharpness: float = 8.0

    def embed(self, terms: np.ndarray) -> np.ndarray:
        return _unit(weighted(terms, self.rarity) @ self.projection)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled rows, weighted by similarity.

        Without any text to compare, the share among all labelled rows; without labelled rows, 1:
        nothing speaks against a document.
        """
        if not len(self.labels):
            return np.ones(len(terms))
        near = self.embed(terms) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        at = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, at, 1), 1e-3).astype(np.float64) ** self.sharpness
        votes = (weight * self.labels[at]).sum(1) / weight.sum(1)
        return np.where(terms.any(axis=1), np.clip(votes, 0, 1), self.labels.mean())


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def weighted(terms: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return np.hstack([_unit(terms[:, :-1] * rarity), REPEAT_WEIGHT * terms[:, -1:]]).astype(np.float32)


def document_frequencies(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, int]:
    """In how many of all documents each trigram term occurs, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(TERMS, np.int64)
        for _, texts in text_blocks(batches, "text"):
            for t in texts:
                found[:-1] += term_weights(t)[:-1] > 0
                found[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(TERMS), pa.int32()), pa.array(found)], ["term", "n"])

    parts = docs.select(F.col(text).alias("text")).mapInArrow(count, "term int, n long")
    total = np.zeros(TERMS, np.int64)
    for term, n in parts.groupBy("term").agg(F.sum("n")).collect():  # a row for each of the fixed terms
        total[term] = n
    return total[:-1], int(total[-1])


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "label",
        sample: int = 4000, directions: int = 32) -> QualityModel:
    """Learn from at most ``sample`` rows of ``labels`` (key, label 0 or 1), chosen by a hash of the key.

    Term rarity is counted over all of ``docs``. Labels without a document or without a value are
    passed over.
    """
    seen, total = document_frequencies(docs, text)
    rarity = np.log((1 + total) / (1 + seen)).astype(np.float32) + 1e-3
    chosen = (labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna()
              .join(docs.select(F.col(key).alias("key")), "key", "left_semi")
              .orderBy(F.xxhash64("key"), "key", "label").limit(sample))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, "text"):
            found = [term_weights(t).astype(np.float16).tobytes() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(found, pa.binary())], ["order", "label", "terms"])

    got = sorted(map(tuple, rows.select(F.xxhash64("key", "text").alias("order"), "label", "text")
                     .mapInArrow(terms, "order long, label int, terms binary").toLocalIterator()))
    if not got:
        empty = np.zeros((0, directions), np.float32)
        return QualityModel(rarity, np.zeros((TERMS, directions), np.float32), empty, np.zeros(0))
    matrix = weighted(np.frombuffer(b"".join(r[2] for r in got), np.float16).reshape(len(got), TERMS).astype(np.float32), rarity)
    basis = np.random.default_rng(0).standard_normal((TERMS, directions + 10)).astype(np.float32)
    for _ in range(4):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    _, _, turned = np.linalg.svd(matrix @ basis, full_matrices=False)
    projection = (basis @ turned.T)[:, :directions]
    return QualityModel(rarity, projection, _unit(matrix @ projection), np.array([r[1] for r in got], float))


def with_scores(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "score",
                keep: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` (its ``keep`` columns; default all) with its score from 0 to 1.

    Null texts count as empty. A column that is already called ``name`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in (docs.columns if keep is None else keep) if c != name]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, "_scored_text"):
            found = [shared.value.scores(np.stack([term_weights(t) for t in texts[i:i + _BLOCK]]))
                     for i in range(0, len(texts), _BLOCK)]
            columns = [part.column(i) for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(found))], [*kept, name])

    rows = docs.select(*kept, F.col(text).alias("_scored_text"))
    schema = rows.select(*kept).schema.add(name, "double")
    return rows.mapInArrow(score, schema)
