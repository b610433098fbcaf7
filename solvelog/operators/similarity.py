"""Near-duplicate text pairs by word-set Jaccard similarity, with MinHash banding (LSH).

Titles with the same word set are grouped first, so identical sets are compared once. Each
distinct word set gets `bands * rows` MinHash values; sets agreeing on all values of at least
one band become candidates (a join on (band, band hash), whose buckets only hold sets that
agree on `rows` hashes). Every candidate is then verified with its exact Jaccard similarity, so
each reported pair qualifies; a pair at similarity s is missed with probability
(1 - s**rows) ** bands (below 0.05% at s = 0.8 with 20 bands of 5).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def word_set(text: Column) -> Column:
    """Distinct words of the trimmed, lower-cased text split on white space."""
    words = F.split(F.lower(text), r"(?U)\s+")
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: w != F.lit(""))))


def minhash_signatures(sets: DataFrame, n: int) -> DataFrame:
    """sets(set_id, words) -> (set_id, h0 .. h{n-1}): per set, the smallest of n seeded 64-bit
    hashes over its words. Words are exploded and the minima taken by one hash aggregate, so every
    hash is a generated-code expression (no per-row lambda)."""
    words = sets.select("set_id", F.explode("words").alias("w"))
    hashed = words.select("set_id", *[F.xxhash64(F.lit(i), F.col("w")).alias(f"h{i}") for i in range(n)])
    return hashed.groupBy("set_id").agg(*[F.min(f"h{i}").alias(f"h{i}") for i in range(n)])


def similar_sets(sets: DataFrame, threshold: float, bands: int = 20, rows: int = 5) -> DataFrame:
    """sets(set_id, words) -> (id_a, id_b, similarity) for distinct sets, id_a < id_b."""
    signed = minhash_signatures(sets.where(F.size("words") > 0), bands * rows)
    band_hashes = F.array(
        *[F.xxhash64(*[F.col(f"h{b * rows + j}") for j in range(rows)]) for b in range(bands)]
    )
    banded = signed.select("set_id", F.posexplode(band_hashes).alias("band", "band_hash"))
    left = banded.select(F.col("set_id").alias("id_a"), "band", "band_hash")
    right = banded.select(F.col("set_id").alias("id_b"), "band", "band_hash")
    candidates = (
        left.join(right, ["band", "band_hash"]).where(F.col("id_a") < F.col("id_b")).select("id_a", "id_b").distinct()
    )
    wa = sets.select(F.col("set_id").alias("id_a"), F.col("words").alias("wa"))
    wb = sets.select(F.col("set_id").alias("id_b"), F.col("words").alias("wb"))
    scored = candidates.join(wa, "id_a").join(wb, "id_b").withColumn(
        "similarity",
        F.size(F.array_intersect("wa", "wb")).cast("double") / F.size(F.array_union("wa", "wb")).cast("double"),
    )
    return scored.where(F.col("similarity") >= F.lit(threshold)).select("id_a", "id_b", "similarity")


def near_duplicate_texts(texts: DataFrame, col: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct raw texts (a < b by code point) whose word sets have Jaccard >= threshold."""
    raw = texts.select(F.col(col).alias("text")).where(F.col("text").isNotNull()).distinct()
    with_set = raw.withColumn("words", word_set(F.col("text"))).where(F.size("words") > 0)
    with_set = with_set.withColumn("set_id", F.concat_ws(" ", "words"))
    sets = with_set.groupBy("set_id").agg(F.first("words").alias("words"))
    pairs = similar_sets(sets, threshold)
    members = with_set.select("set_id", "text")
    across = (
        pairs.join(members.withColumnRenamed("set_id", "id_a").withColumnRenamed("text", "ta"), "id_a")
        .join(members.withColumnRenamed("set_id", "id_b").withColumnRenamed("text", "tb"), "id_b")
        .select("ta", "tb", "similarity")
    )
    same = (
        members.alias("x")
        .join(members.alias("y"), F.col("x.set_id") == F.col("y.set_id"))
        .where(F.col("x.text") < F.col("y.text"))
        .select(F.col("x.text").alias("ta"), F.col("y.text").alias("tb"), F.lit(1.0).alias("similarity"))
    )
    both = across.unionByName(same)
    return both.select(
        F.least("ta", "tb").alias("title_a"), F.greatest("ta", "tb").alias("title_b"), "similarity"
    ).where(F.col("title_a") != F.col("title_b"))
