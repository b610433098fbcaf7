import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from solvelog.llm import blocks
from solvelog.llm.buckets import in_map, with_id_among
from solvelog.llm.exact_dedup import duplicates, seen_texts, start_dedup
from solvelog.llm.jaccard_join import near_groups, shingle_counts
from solvelog.llm.shingles import set_keys, shingle_sets
from solvelog.llm.words import word_hashes
from solvelog.streaming.common import stream_files
from tests.helpers import scratch

DOCS = "doc_id long, text string, component_id string, places int"


def groups_of(count, linked):
    """The smallest member of each row's group, by brute force."""
    label = list(range(count))
    for _ in range(count):
        for a in range(count):
            for b in range(a):
                if label[a] != label[b] and linked(a, b):
                    low, high = sorted((label[a], label[b]))
                    label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("digest", ["sha2(text, 256)", "cast(length(text) % 2 as string)"])
def test_equal_texts_keep_the_largest_id(spark, digest):
    """Also with a digest so weak that different texts clash."""
    rows = [(1, "a"), (2, "b "), (3, "a"), (4, None), (5, ""), (6, "b"), (7, "a"), (7, "a"), (None, "b"), (8, "ccc")]
    folder, landing = scratch(), scratch()
    for part in (rows[:4], rows[4:7], rows[7:]):
        spark.createDataFrame(part, "doc_id long, text string").coalesce(1).write.mode("append").parquet(landing)
        stream = stream_files(spark, landing, "doc_id long, text string", max_files=1)
        start_dedup(stream, folder, digest=digest).awaitTermination()  # goes on from its checkpoint
    found = duplicates(spark.read.parquet(landing), seen_texts(spark, folder), folder, digest)
    groups = {"a": (7, 4), "b ": (2, 1), "": (5, 2), "b": (6, 2), "ccc": (8, 1)}
    expected = [(doc_id, *groups[text or ""]) for doc_id, text in rows]
    key = str
    assert sorted((tuple(r) for r in found.select("doc_id", "keep_id", "group_size").collect()), key=key) == sorted(expected, key=key)


def edited_texts(chance, count, words=40):
    texts = []
    while len(texts) < count:
        base = [f"w{chance.randrange(400)}" for _ in range(chance.choice([1, 3, 8, words, 4 * words]))]
        for _ in range(4):
            text = list(base)
            for _ in range(chance.randrange(3)):
                text[chance.randrange(len(text))] = "changed"
            texts.append(" ".join(text).replace("w1", "W1", chance.randrange(2)))
    return texts[:count]


def shingles(text, words):
    found = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()


@pytest.mark.parametrize("similar", [(85, 100), (80, 100), (1, 2)])
def test_similar_sets_share_a_key(similar):
    texts = edited_texts(random.Random(2), 160, 300)
    sets = shingle_sets([t.encode() for t in texts], 3)
    keys = [set(set_keys(x, similar).tolist()) for x in sets]
    for a, x in enumerate(sets):
        for b in range(a):
            shared = len(set(x.tolist()) & set(sets[b].tolist()))
            if shared * similar[1] >= similar[0] * (len(x) + len(sets[b]) - shared):
                assert keys[a] & keys[b]


@pytest.mark.parametrize("tile_rows", [2000, 3])
def test_groups_equal_brute_force(spark, monkeypatch, tile_rows):
    """With small tiles, large groups are compared piece by piece."""
    monkeypatch.setattr(blocks, "TILE_ROWS", tile_rows)
    texts = edited_texts(random.Random(7), 90) + [None, "", " \n", "x y", "X  y", "x y z q"]
    docs = spark.createDataFrame([(k, t, "other", 1) for k, t in enumerate(texts)] + [(None, "x y", "", 0), (93, "x y", "", 0)], DOCS)
    found = dict(near_groups(docs, scratch(), words=4, similar=(85, 100)).collect())
    sets = [shingles(t, 4) for t in texts]
    alike = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    assert [found[k] for k in range(len(texts))] == groups_of(len(texts), alike)
    assert len(found) == len(texts)
    counts = shingle_counts(docs.where("places = 1"), 4).orderBy("doc_id").collect()
    assert [r.n_shingles for r in counts] == [len(s) for s in sets]
    assert near_groups(docs.limit(0), scratch()).count() == 0


def test_common_phrases_make_no_blocks(spark):
    """Texts that share a few phrases with many others, but are like one other text at most, are compared with few."""
    chance = random.Random(4)
    phrases = [" ".join(f"p{k}w{i}" for i in range(6)) for k in range(12)]
    texts = []
    for k in range(150):
        own = [f"w{k}x{i}" for i in range(chance.choice([20, 300]))]
        texts.append(" ".join([*own, *chance.sample(phrases, 2)]))
    texts += [f"{text} end" for text in texts[:20]]
    folder = scratch()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = dict(near_groups(docs, folder, words=4, similar=(85, 100)).collect())
    assert found == {k: k if k < 150 else k - 150 for k in range(170)}
    sizes = spark.read.parquet(f"{folder}/members").groupBy("block").count()
    assert sizes.agg(F.max("count")).first()[0] <= 8


def test_only_keys_of_several_texts_are_in_the_map(spark):
    texts = [" ".join(f"w{k}x{i}" for i in range(40)) for k in range(30)] + ["one two", "one two three"]
    rows = spark.createDataFrame([(k, t.encode()) for k, t in enumerate(texts)], "id long, content binary").repartition(3)

    def keys_of(contents):
        return [np.unique(word_hashes([content])[0]) for content in contents]

    shared = blocks.shared_keys(rows, keys_of)
    assert in_map(word_hashes([b"one two"])[0], shared).all()
    assert sum(x.bit_count() for x in shared.tolist()) == 2
    kept = with_id_among(rows, rows.where("id in (3, 31)").select("id"))
    assert sorted(row.id for row in kept.collect()) == [3, 31]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]
