"""The additive upsert into running totals."""

import random

from pyspark.sql import functions as F

from solvelog.operators.merge import merge_add
from solvelog.operators.rollups import count_by_tag


def totals(spark, rows):
    return spark.createDataFrame(rows, "company string, question_solved bigint")


def sorted_rows(df):
    return sorted([tuple(r) for r in df.collect()], key=repr)


def test_five_cases(spark):
    target = totals(spark, [("a", 5), ("b", 2), ("z", None), (None, 0)])
    delta = totals(spark, [("a", 3), ("c", 1), ("z", 4), (None, 0)])
    got = sorted_rows(merge_add(target, delta, "company"))
    assert got == sorted([("a", 8), ("b", 2), ("c", 1), ("z", None), (None, 0), (None, 0)], key=repr)


def test_null_safe_matches_null(spark):
    target = totals(spark, [("a", 5), (None, 0)])
    delta = totals(spark, [("a", 1), (None, 0)])
    got = sorted_rows(merge_add(target, delta, "company", null_safe=True))
    assert got == sorted([("a", 6), (None, 0)], key=repr)


def test_repeated_target_keys_each_get_the_delta(spark):
    target = totals(spark, [("a", 1), ("a", 2)])
    delta = totals(spark, [("a", 10)])
    assert sorted_rows(merge_add(target, delta, "company")) == [("a", 11), ("a", 12)]


def test_any_split_merges_like_one_merge(spark):
    rng = random.Random(7)
    tags = ["a", "b", "c", None, "A", "a "]
    rows = [([rng.choice(tags) for _ in range(rng.randint(0, 3))],) for _ in range(200)]
    facts = spark.createDataFrame(rows, "company array<string>").withColumn("i", F.monotonically_increasing_id())
    start = totals(spark, [("a", 100), ("zz", None), (None, 0)])
    once = merge_add(start, count_by_tag(facts, "company"), "company", null_safe=True)
    cuts = sorted(rng.sample(range(1, 199), 4))
    ids = [r.i for r in facts.orderBy("i").collect()]
    bounds = [ids[0]] + [ids[c] for c in cuts] + [ids[-1] + 1]
    current = start
    for lo, hi in zip(bounds, bounds[1:]):
        part = facts.where((F.col("i") >= lo) & (F.col("i") < hi))
        current = merge_add(current, count_by_tag(part, "company"), "company", null_safe=True)
    assert sorted_rows(current) == sorted_rows(once)
