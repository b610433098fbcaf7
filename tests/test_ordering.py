"""Sorted reports keep their order, including where null rows go."""

from solvelog.plans import facts


def test_daily_report_oldest_first_null_last(spark, odd_dir):
    rows = facts.daily_solved_report(spark, odd_dir).collect()
    dates = [r.date for r in rows]
    assert dates[-1] is None and rows[-1].daily_solved == 0
    assert dates[:-1] == sorted(dates[:-1])


def test_daily_newest_first_null_first(spark, odd_dir):
    rows = facts.daily_newest_first(spark, odd_dir).collect()
    assert rows[0].created_at is None and rows[0].question_solved == 0
    dates = [r.created_at for r in rows[1:]]
    assert dates == sorted(dates, reverse=True)


def test_facts_newest_first(spark, odd_dir):
    rows = facts.facts_newest_first(spark, odd_dir).collect()
    nulls = [r for r in rows if r.created_at is None]
    assert rows[: len(nulls)] == nulls
    times = [r.created_at for r in rows[len(nulls):]]
    assert times == sorted(times, reverse=True)


def test_top10_ordered_by_rank_then_name(spark, odd_dir):
    rows = facts.top10_companies(spark, odd_dir).collect()
    keys = [(r["rank"], r.company) for r in rows]
    assert keys == sorted(keys)
    assert all(r["rank"] <= 10 for r in rows)
    assert all(r.company != "N/A" for r in rows)


def test_running_total_ordered(spark, sf_small):
    rows = facts.daily_running_total(spark, sf_small).collect()
    total = 0
    for r in rows:
        total += r.daily_solved
        assert r.running_total == total
    assert [r.date for r in rows] == sorted(r.date for r in rows)
