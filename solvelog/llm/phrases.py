"""Collocations: phrases whose words stand together more often than chance would have it.

Phrases are mined from relations of occurrences, one word longer each time. The relation of all word
occurrences is stored once, sorted by piece of text and position, as arrays of word numbers with a 0
between pieces; each row numbers its distinct words. To extend phrases by a word:

1. Occurrences of phrases that aren't frequent are left out. Which ones are is told by a bit map of
   fixed size; the few others that it lets through cost time, not correctness.
2. The rest is joined with itself on piece and adjacent position. As both sides are sorted, that is a
   look at each occurrence's neighbour.
3. The longer phrases are counted in buckets, by some bits of their hash. Most phrases are rare, and a bucket's
   number takes far less room on its way to other machines than a phrase does.
4. Only phrases of frequent buckets are counted one by one, and the frequent ones are kept.

Single words are counted in the same two steps.

Every part of a frequent phrase is frequent, so the tables of frequent phrases hold all the counts that
scores need.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solvelog.llm.buckets import bit_map, frequent_buckets, in_map
from solvelog.llm.tables import few_rows_at_once, releasing, run_folder, stored
from solvelog.llm.words import mixed, words_in
from solvelog.sources.tables import read_table

LONGEST = 5
LEAST = 100
#: A phrase inside a longer one goes if the longer one has at least this share (in %) of its occurrences.
COVERED = 100
BEST = 2000
BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
GAP = BREAK | np.isin(np.arange(256), [0x20, 0x09])
#: Text of one language that makes one row of the relation, and the text a task holds at a time.
ROW_BYTES, HELD_BYTES = 1 << 20, 8 << 20
#: Rows are large, so the size of pages and row groups is looked at after every few rows, not after a hundred:
#: writers and readers hold a row group in memory.
SMALL_GROUPS = {"compression": "zstd", "parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 10}
#: Occurrences of phrases that a task counts at once.
PHRASES_AT_ONCE = 2_000_000
RELATION = "lang string, words binary, names array<struct<hash: bigint, word: string, n: bigint>>"


def extended(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of phrases with one more word."""
    return mixed(phrase * np.uint64(0x9E3779B97F4A7C15) + word)


def in_language(words: np.ndarray, lang: str) -> np.ndarray:
    """The hashes of words of one language, from those of the words alone. The language's own hash is of another
    kind than a word's: "es" in English and "en" in Spanish must differ, and so must `en` and `EN`."""
    return mixed(words + np.frombuffer(blake2b(lang.encode(), digest_size=8).digest(), np.uint64))


def occurrences(docs: DataFrame) -> DataFrame:
    """docs(text, lang) -> the relation of word occurrences: rows of many texts in one language, each with
    its distinct words. The language is part of a word's hash."""

    def row(lang: str, texts: list[bytes]) -> dict:
        data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)  # lowers A-Z only
        hashes, starts, ends = words_in(data, GAP)
        hashes = in_language(hashes, lang)
        distinct, first, number, n = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        text = data.tobytes()
        names = [text[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        piece = np.cumsum(BREAK[data])[starts]
        words = np.insert(number.astype(np.uint32) + np.uint32(1), np.flatnonzero(np.diff(piece)) + 1, 0)
        columns = [pa.array(distinct.view(np.int64)), pa.array(names, pa.string()), pa.array(n)]
        return {"lang": lang, "words": words.tobytes(), "names": pa.StructArray.from_arrays(columns, ["hash", "word", "n"])}

    @releasing
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}

        def out(lang: str) -> pa.RecordBatch:
            found = row(lang, waiting.pop(lang))
            sizes.pop(lang)
            names = pa.ListArray.from_arrays([0, len(found["names"])], found["names"])
            return pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([found["words"]]), names], ["lang", "words", "names"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                waiting.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text)
                if sizes[lang] >= ROW_BYTES:
                    yield out(lang)
                elif sum(sizes.values()) >= HELD_BYTES:
                    yield out(max(sizes, key=sizes.get))
        for lang in list(waiting):
            yield out(lang)

    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")), F.col("text").cast("binary"))
    return texts.mapInArrow(read, RELATION)


def names_in_map(relation: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Counts (lang, hash, word, n) of the words that are in the bit map, for each row of the relation."""
    bits = relation.sparkSession.sparkContext.broadcast(frequent)  # its size is fixed

    @releasing
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, names in zip(*batch.columns):
                hashes = names.values.field("hash").to_numpy().view(np.uint64)
                found = names.values.filter(pa.array(in_map(hashes, bits.value)))
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(found)), *found.flatten()], ["lang", "hash", "word", "n"])

    return relation.select("lang", "names").mapInArrow(pick, "lang string, hash long, word string, n long")


def longer_phrases(relation: DataFrame, length: int, frequent: np.ndarray, in_buckets: int = 0) -> DataFrame:
    """Counts (phrase, word, n) of phrases of `length` words that are in the bit map with all their parts: the hash
    of the phrase without its last word, that word's hash, and the occurrences in a part of the relation.

    In buckets, counts (bucket, n) of the phrases all of whose parts are in the bit map: the low bits of their
    hash, and all occurrences, if these are at least `in_buckets`."""
    bits = relation.sparkSession.sparkContext.broadcast(frequent)  # its size is fixed

    def occurring(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The hashes of phrases, of what comes before their last word, and of that word."""
        for numbers, names in zip(*batch.columns):
            numbers = np.frombuffer(numbers.as_buffer(), np.uint32)
            hashes = np.insert(names.values.to_numpy().view(np.uint64), 0, 0)
            words = hashes[numbers]
            at = np.flatnonzero(in_map(hashes, bits.value)[numbers] & (numbers != 0))
            phrases = words[at]
            for size in range(2, length + 1):
                joins = np.flatnonzero(np.diff(at) == 1)  # the next position begins a frequent phrase too
                before, last = phrases[joins], words[at[joins] + size - 1]
                at, phrases = at[joins], extended(before, last)
                if size < length or not in_buckets:
                    kept = in_map(phrases, bits.value)
                    at, phrases, before, last = at[kept], phrases[kept], before[kept], last[kept]
            yield phrases, before, last

    def counted(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        phrases, before, last = map(np.concatenate, zip(*held))
        _, first, n = np.unique(phrases, return_index=True, return_counts=True)
        for k in range(0, len(first), 50_000):
            part = first[k : k + 50_000]
            columns = [before[part].view(np.int64), last[part].view(np.int64), n[k : k + 50_000]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["phrase", "word", "n"])

    @releasing
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for found in occurring(batch):
                held.append(found)
                size += len(found[0])
                if size >= PHRASES_AT_ONCE:
                    yield from counted(held)
                    held, size = [], 0
        if held:
            yield from counted(held)

    rows = relation.select("words", "names.hash")
    if in_buckets:
        return frequent_buckets(rows, lambda batch: (phrases for phrases, _, _ in occurring(batch)), in_buckets)
    return rows.mapInArrow(count, "phrase long, word long, n long")


def with_hash(phrases: DataFrame) -> DataFrame:
    """Adds the hash of (phrase, word), the same as `extended` gives."""

    @releasing
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrase, word = (batch.column(k).to_numpy(zero_copy_only=False).view(np.uint64) for k in (0, 1))
            hashes = pa.array(extended(phrase, word).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, hashes], ["phrase", "word", "n", "hash"])

    return phrases.mapInArrow(add, "phrase long, word long, n long, hash long")


def frequent_phrases(docs: DataFrame, folder: str, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """docs(text, lang) -> all phrases of up to `longest` words with at least `least` occurrences: (lang, words,
    a), `words` being an array; and the word occurrences of each language: (lang, n)."""
    with few_rows_at_once(docs.sparkSession, 500):
        occurrences(docs).write.options(**SMALL_GROUPS).parquet(f"{folder}/occurrences")
    relation = docs.sparkSession.read.schema(RELATION).parquet(f"{folder}/occurrences")
    totals = relation.groupBy("lang").agg(F.sum(F.expr("aggregate(names.n, 0L, (a, b) -> a + b)")).alias("n"))
    bucket = F.col("hash").bitwiseAND(F.lit((1 << 32) - 1)).alias("hash")
    buckets = relation.select(F.inline("names")).groupBy(bucket).agg(F.sum("n").alias("n"))
    with few_rows_at_once(docs.sparkSession, 8):  # the relation's rows take a megabyte each
        names = names_in_map(relation, bit_map(buckets.where(F.col("n") >= least)))
        counts = names.groupBy("lang", "word", "hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        levels = [stored(counts.select("hash", "lang", F.array("word").alias("words"), "n"), folder, "frequent-1")]
    known = bit_map(levels[0])
    for length in range(2, longest + 1):
        buckets = longer_phrases(relation, length, known, in_buckets=least)
        with few_rows_at_once(docs.sparkSession, 8):
            known |= bit_map(buckets.select(F.col("bucket").cast("long").alias("hash")))
            found = longer_phrases(relation, length, known).groupBy("phrase", "word").agg(F.sum("n").alias("n"))
            found = stored(found.where(F.col("n") >= least), folder, f"counts-{length}")
        found = with_hash(found)
        before = levels[-1].select(F.col("hash").alias("phrase"), "lang", F.col("words").alias("begin"))
        last = levels[0].select(F.col("hash").alias("word"), F.col("words").alias("end"))
        named = found.join(before, "phrase").join(last, "word")
        levels.append(stored(named.select("hash", "lang", F.concat("begin", "end").alias("words"), "n"), folder, f"frequent-{length}"))
    return reduce(DataFrame.union, levels).select("lang", "words", F.col("n").alias("a")), totals


def collocations(
    docs: DataFrame, folder: str, least: int = LEAST, longest: int = LONGEST, covered: int = COVERED, best: int = BEST
) -> DataFrame:
    """docs(text, lang) -> the best collocations of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase is scored by how much more often it occurs than its two parts would meet by chance, cut where
    that is least. Texts count without regard to the case of A-Z; phrases don't reach over a punctuation mark
    or a line's end. Missing and empty texts have no words; a missing language is `und`; repeated rows count
    each time; other columns are ignored; an empty table gives no phrases.
    """
    frequent, totals = frequent_phrases(docs, folder, least, longest)
    size = F.size("words")
    candidates = frequent.where(size > 1)
    parts = frequent.select("lang", "words", "a")
    cuts = candidates.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": F.expr("slice(words, 1, cut)"), "right": F.expr("slice(words, cut + 1, size(words))")})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("words").alias(side), F.col("a").alias(count)), ["lang", side])
    whole = "cast({} as decimal(18, 0))".format
    score = F.expr(f"{whole('1000 * a')} * {whole('n')} div ({whole('l')} * {whole('r')})")  # exact beyond 64 bits
    cuts = cuts.join(totals, "lang").withColumn("score", score)
    lowest = F.min_by(F.struct("l", "r", "n", "score"), F.struct("score", "cut")).alias("at")
    scored = cuts.groupBy("lang", "words", "a").agg(lowest).select("lang", "words", "a", "at.*")

    inner = "flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))"
    inside = candidates.where(size > 2).select("lang", F.explode(F.expr(inner)).alias("words"), F.col("a").alias("longer"))
    inside = inside.groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    free = scored.join(inside, ["lang", "words"], "left").where(f"longer is null or 100 * longer < {covered} * a")
    phrase = free.withColumn("phrase", F.array_join("words", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrase.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best 2,000 collocations of each language in all documents."""
    return collocations(read_table(spark, data_dir, "documents"), run_folder(spark, "collocations"))
