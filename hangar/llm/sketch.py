"""Bottom-k sketches of documents: the k smallest hashes of their word shingles.

Sketches of parts merge into the sketch of the whole, and two sketches estimate how much two texts
share and how many distinct shingles they have. Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 128
WORDS = 5


def shingle_hashes(text: Column, words: int = WORDS) -> Column:
    """A hash for every run of ``words`` words of the lower-cased text; fewer words make one run."""
    each = F.transform(F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))

    def runs(hashes: Column) -> Column:
        starts = F.greatest(F.size(hashes) - (words - 1), F.least(F.size(hashes), F.lit(1)))
        return F.transform(F.slice(hashes, 1, starts), lambda first, i: F.xxhash64(
            first, *[F.get(hashes, i + j) for j in range(1, words)]))

    return F.element_at(F.transform(F.array(each), runs), 1)


def bottom(hashes: Column, k: int = K) -> Column:
    """The sketch of an array of hashes: its k smallest distinct values in order."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of all shingles of two texts that both have; 1 if neither has any."""
    union = merge(a, b, k)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return F.when(F.size(union) == 0, 1.0).otherwise(shared / F.size(union))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    share = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if it has none."""
    both = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(both / distinct_shingles(a, k), F.lit(1.0)))


def as_text(a: Column) -> Column:
    """A sketch as a string: each hash as 16 hex digits."""
    return F.lower(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def with_sketches(docs: DataFrame, texts: dict[str, str], k: int = K, words: int = WORDS) -> DataFrame:
    """Add a sketch column for each text column (``{new column: text column}``), replacing namesakes."""
    return docs.withColumns({name: bottom(shingle_hashes(F.col(text), words), k) for name, text in texts.items()})
