"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from solvelog.llm.phrases import bit_map, collocations, longer_phrases, occurrences
from tests.helpers import scratch

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = str.maketrans(UPPER, UPPER.lower())


def by_counting(rows, least, best):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    out = {}
    for (lang, words), a in frequent.items():
        wider = [b for (other, longer), b in frequent.items() if other == lang and len(longer) > len(words) and any(
            longer[i : i + len(words)] == words for i in range(len(longer) - len(words) + 1))]
        if any(b >= a for b in wider):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, found in out.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1)
    )


def test_matches_plain_counts(spark):
    random.seed(5)
    words = ["New", "york", "new", "city", "é", "É", "the", "a b", "x", "日本", "\x1c", "zz"]
    rows = []
    for k in range(300):
        text = "".join(random.choice(words) + random.choice([" ", " ", "  ", "\t", ". ", "\n", " ,", "!"]) for _ in range(random.randrange(60)))
        rows.append((text, [None, "en", "fr", "en"][k % 4], k, None))
    rows += [(None, "en", 1, None), ("", None, 1, None), ("a a a a a a a a", "aa", 1, None)] + [("New York City is big", "en", 1, None)] * 20
    docs = spark.createDataFrame(rows, "text string, lang string, n long, words string")
    for least, best in ((4, 1000), (9, 7)):
        found = sorted(tuple(row) for row in collocations(docs, scratch(), least=least, best=best).collect())
        assert found == by_counting([row[:2] for row in rows], least, best)


def test_languages_are_counted_apart(spark):
    # Made up: language codes that are also words of the other language, or differ in case only.
    rows = [("es en es es en", "en")] * 5 + [("en es es en en", "es")] * 4 + [("es en en", lang) for lang in ("EN", "", "e n", None, "UND")] * 3
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = collocations(docs, scratch(), least=3)
    assert dict(found.dtypes)["rank"] == "bigint"
    assert sorted(tuple(row) for row in found.collect()) == by_counting(rows, 3, 2000)


def test_only_phrases_of_frequent_buckets_are_counted_one_by_one(spark):
    rows = [(f"new york w{k}", "en") for k in range(50)] + [(" ".join(f"w{k}" for k in range(50)), "en")] * 2
    relation = occurrences(spark.createDataFrame(rows, "text string, lang string")).cache()
    known = bit_map(relation.select(F.inline("names")))
    buckets = longer_phrases(relation, 2, known, in_buckets=True).groupBy("bucket").agg(F.sum("n").alias("n"))
    assert sorted(row.n for row in buckets.collect()) == [1] * 50 + [2] * 49 + [50]
    frequent = bit_map(buckets.where("n >= 9").select(F.col("bucket").cast("long").alias("hash")))
    single = longer_phrases(relation, 2, known | frequent).groupBy("phrase", "word").agg(F.sum("n").alias("n"))
    assert [row.n for row in single.collect()] == [50]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert collocations(docs, scratch()).count() == 0
