"""Estimating jobs against exact answers computed another way."""

import itertools
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from solvelog.operators.similarity import near_duplicate_texts
from solvelog.plans import analytics, facts
from tests.helpers import scratch
from tests.oracle import duck


def test_distinct_companies_within_five_percent(spark, sf_mid):
    got = {r.month: r.distinct_companies for r in analytics.approx_distinct_companies(spark, sf_mid).collect()}
    exact = dict(
        duck(sf_mid).execute(
            "SELECT CAST(date_trunc('month', created_at) AS DATE), COUNT(DISTINCT c) FROM "
            "(SELECT created_at, unnest(company) AS c FROM question_facts WHERE created_at IS NOT NULL) t "
            "WHERE c IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_top_companies_bounds(spark, odd_dir):
    got = {r.company: r.question_solved for r in analytics.approx_top_companies(spark, odd_dir).collect()}
    exact = dict(
        duck(odd_dir).execute(
            "SELECT c, COUNT(*) FROM (SELECT unnest(company) AS c FROM question_facts "
            "WHERE CAST(created_at AS DATE) > DATE '2021-01-01') t WHERE c IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    n = sum(exact.values())
    for tag, count in exact.items():
        if count >= 0.01 * n:
            assert tag in got
        if count < 0.009 * n:
            assert tag not in got
    for tag, est in got.items():
        assert abs(est - exact[tag]) <= 0.001 * n


def test_daily_quantiles_within_rank_tolerance(spark, sf_mid):
    got = {r.month: r for r in analytics.approx_daily_quantiles(spark, sf_mid).collect()}
    daily = duck(sf_mid).execute(
        "SELECT CAST(date_trunc('month', created_at) AS DATE), COUNT(*) FROM question_facts "
        "WHERE created_at IS NOT NULL GROUP BY CAST(created_at AS DATE), 1"
    ).fetchall()
    by_month = {}
    for month, count in daily:
        by_month.setdefault(month, []).append(count)
    assert set(got) == set(by_month)
    for month, counts in by_month.items():
        counts.sort()
        row = got[month]
        assert row.active_days == len(counts)
        tol = max(1, math.ceil(0.01 * len(counts)))
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            target = q * len(counts)
            ranks = [i + 1 for i, c in enumerate(counts) if c == value]
            assert ranks and min(abs(r - target) for r in ranks) <= tol + 1


def exact_pairs(titles, threshold=0.8):
    def words(t):
        return frozenset(t.strip().lower().split())

    sets = {t: words(t) for t in set(titles) if t is not None}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        wa, wb = sets[a], sets[b]
        if not wa or not wb:
            continue
        j = len(wa & wb) / len(wa | wb)
        if j >= threshold:
            out[(a, b)] = j
    return out


def test_near_duplicates_against_brute_force(spark):
    # Made-up titles for the test: case, spacing and word-order variants plus unrelated ones.
    titles = [
        "Merge Binary Paths Over a Window",
        "merge binary paths over a window ",
        "Merge  Binary Paths Over A Window",
        "Merge Binary Paths Over a Sliding Window",
        "Window over a binary paths merge",
        "Rank Seat Upgrades Across Shards",
        "Rank Seat Upgrades",
        "Sort Kiosk Sessions",
        "Sort Kiosk Sessions II",
        "   ",
        None,
        "Zoë Analytics Report",
        "ZOË analytics report",
    ]
    df = spark.createDataFrame([(t,) for t in titles], "question_title string")
    got = {(r.title_a, r.title_b): r.similarity for r in near_duplicate_texts(df, "question_title").collect()}
    exact = exact_pairs(titles)
    assert set(got) == set(exact)
    for pair, sim in got.items():
        assert abs(sim - exact[pair]) < 1e-9


def test_near_duplicates_recall_on_facts(spark, sf_small):
    titles = [r[0] for r in spark.read.parquet(f"{sf_small}/question_facts.parquet").select("question_title").distinct().collect()]
    exact = exact_pairs(titles)
    got = {(r.title_a, r.title_b) for r in analytics.near_duplicate_titles(spark, sf_small).collect()}
    assert got <= set(exact)
    assert len(got) >= 0.95 * len(exact)


def test_name_variants_against_python(spark, odd_dir):
    got = {r.normalized: (tuple(r.spellings), r.occurrences) for r in facts.company_name_variants(spark, odd_dir).collect()}
    tags = [t for (arr,) in duckdb.sql(f"SELECT company FROM '{odd_dir}/question_facts.parquet'").fetchall() if arr for t in arr if t is not None]
    groups = {}
    for t in tags:
        groups.setdefault(t.strip().lower(), []).append(t)
    exact = {}
    for norm, spellings in groups.items():
        distinct = sorted(set(spellings), key=lambda s: s.encode("utf-8"))
        if len(distinct) >= 2:
            exact[norm] = (tuple(distinct), len(spellings))
    assert got == exact


def forecast_of(spark, counts):
    """The forecast from made-up daily counts, the first day being 2024-01-01."""
    days = spark.createDataFrame(list(enumerate(counts)), "day int, n int")
    stamp = F.expr("cast(date_add(date'2024-01-01', day) as timestamp_ntz)")
    rows = days.select(F.explode(F.sequence(F.lit(0), "n")).alias("k"), "n", stamp.alias("created_at")).where("k < n")
    no_text = F.lit(None).cast("string")
    folder = scratch()
    rows.select(
        no_text.alias("question_title"), no_text.alias("difficulty"), "created_at", no_text.alias("platform"),
        F.array().cast("array<string>").alias("company"),
    ).write.parquet(f"{folder}/question_facts.parquet")
    return analytics.daily_count_forecast(spark, folder).collect()


def test_forecast_continues_what_it_knows(spark):
    level = forecast_of(spark, [5] * 70)
    assert [str(r.date) for r in level][::27] == ["2024-03-11", "2024-04-07"]
    assert [r.forecast for r in level] == pytest.approx([5.0] * 28)
    weekly = forecast_of(spark, [9, 1, 1, 1, 1, 1, 0] * 20)
    assert all(r.forecast > 6 if r.date.weekday() == 0 else r.forecast < 2 for r in weekly)
    rising = forecast_of(spark, list(range(1, 141)))
    assert rising[-1].forecast > rising[0].forecast > 120


def test_forecast_uses_the_whole_history(spark):
    assert forecast_of(spark, [40] * 30 + [5] * 100) != forecast_of(spark, [5] * 130)
