"""Loads and refreshes that go on from what earlier ones left. All pages and bodies are made up."""

import datetime as dt
import json

import pytest

from solvelog.plans.refresh import ReportTables, reporting_tables_refresh
from solvelog.plans.runs import continued_question_loads, load_good_batches, run_pending_days, staging_runs
from solvelog.schemas import FACT_SCHEMA, RESPONSE_LINE_SCHEMA, STAGING_SCHEMA, totals_schema
from solvelog.sinks.rejects import RejectsTable
from tests.helpers import scratch

UTC = dt.timezone.utc


def page(page_id, created, title="t", edited="2024-07-01"):
    named = {"select": {"name": "x"}}
    return {
        "id": page_id, "created_time": f"{created}T10:00:00.000Z", "last_edited_time": edited, "url": f"url-{page_id}",
        "properties": {
            "Questions": {"title": [{"text": {"content": title}}]}, "Difficulty": named, "Platform": named,
            "question_type": named, "Status": {"status": {"name": "Solved"}},
        },
    }


def landed(spark, *lines):
    """(day, database, pages or body, status) each."""
    rows = []
    for number, (day, database, content, status) in enumerate(lines):
        body = content if isinstance(content, str) else json.dumps({"results": content})
        rows.append((number, database, None, status, dt.datetime(2024, 6, day, 5, tzinfo=UTC), body))
    return spark.createDataFrame(rows, RESPONSE_LINE_SCHEMA)


def staged(spark, *pages):
    rows = [(p, "t", "x", dt.datetime.fromisoformat(day), "x", "", "x", None, "Solved", f"url-{p}", dt.date.fromisoformat(day))
            for p, day in pages]
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def series(spark, root, lines, earlier, at_once=31):
    table = staging_runs(spark, root)
    run_pending_days(lines, earlier, table, RejectsTable(spark, f"{root}/rejects"), scratch(), at_once)
    return sorted((r.run_date.day, r.page_id, r.question_title) for r in table.read_all().collect())


@pytest.mark.parametrize("at_once", [1, 31])
def test_each_run_goes_on_from_the_runs_before(spark, at_once):
    lines = landed(
        spark,
        (1, "a", [page("known", "2024-05-01"), page("p1", "2024-05-10"), page("early", "2024-04-30")], 200),
        (1, "b", [page("p1", "2024-05-10", "newer", "2024-07-02"), page("bad", "2024-05-10", None)], 200),
        (2, "a", [page("late", "2024-05-09"), page("p1", "2024-05-10", "newest", "2024-07-03")], 200),
        (3, "a", [page("moved", "2024-05-08"), page("p2", "2024-05-10")], 200),
        # Created before the bound at first, then after it: only the second run may load it.
        (4, "a", [page("moved", "2024-05-12"), page("p3", "2024-05-11"), page("p2", "2024-06-30")], 200),
        # p2 was loaded on the third, so its later date is no bound for the fifth.
        (5, "a", [page("p4", "2024-05-12")], 200),
        (6, "a", "broken {", 200),
    )
    root = scratch()
    expected = [(1, "p1", "newer"), (3, "p2", "t"), (4, "moved", "t"), (4, "p3", "t"), (5, "p4", "t")]
    earlier = staged(spark, ("known", "2024-05-01"))
    assert series(spark, root, lines, earlier, at_once) == expected
    assert series(spark, root, lines, earlier, at_once) == expected
    reasons = sorted(r.reject_reason for r in RejectsTable(spark, f"{root}/rejects").read().collect())
    assert reasons == ["malformed_response", "question_title"]


def test_a_stopped_series_goes_on_where_it_stopped(spark, monkeypatch):
    lines = landed(spark, *[(day, "a", [page(f"p{day}", f"2024-05-{day:02d}")], 200) for day in (1, 2, 3)])
    earlier, root = staged(spark, ("old", "2024-04-01")), scratch()
    from solvelog.sinks.snapshots import SnapshotTable

    write = SnapshotTable.write

    def stops(self, rows, version):
        if version == 2:
            raise RuntimeError("stopped on purpose")
        return write(self, rows, version)

    with monkeypatch.context() as patched:
        patched.setattr(SnapshotTable, "write", stops)
        with pytest.raises(RuntimeError):
            series(spark, root, lines, earlier, 1)
    assert [r.page_id for r in staging_runs(spark, root).read_all().collect()] == ["p1"]
    assert [found[:2] for found in series(spark, root, lines, earlier, 1)] == [(1, "p1"), (2, "p2"), (3, "p3")]


def test_series_over_stored_tables_adds_nothing_twice(spark, odd_dir):
    root = scratch()
    first = continued_question_loads(spark, odd_dir, root).collect()
    keys = [r.page_id or r.page_url for r in first]
    assert len(keys) == len(set(keys)) > 0
    assert len(continued_question_loads(spark, odd_dir, root).collect()) == len(first)


def test_one_bad_page_fails_its_batch(spark):
    lines = landed(
        spark,
        (1, "b", [page("p1", "2024-05-02"), page("p2", "2024-05-02"), page("p2", "2024-05-02", "newer", "2024-07-09")], 200),
        (1, "a", [page("p1", "2024-05-02"), page("bad", "2024-05-02", None)], 200),
        (2, "a", [page("p1", "2024-05-02"), page("p3", "2024-05-02"), page("old", "2024-04-01")], 200),
        (2, "a", "busy", 503),
        (2, "b", "broken {", 200),
        (2, "b", [page("p4", "2024-05-02")], 200),
        (3, "a", "busy", 503),
    )
    root = scratch()
    table, rejects = staging_runs(spark, root), RejectsTable(spark, f"{root}/rejects")
    earlier = staged(spark, ("known", "2024-05-01"))

    def load():
        found = load_good_batches(lines, earlier, table, rejects, scratch()).collect()
        return sorted((r.run_date.day, r.database_id, r.pages, r.bad_pages, r.bad_lines, r.failed, r.written) for r in found)

    expected = [
        (1, "a", 2, 1, 0, True, 0), (1, "b", 3, 0, 0, False, 2), (2, "a", 3, 0, 0, False, 1), (2, "b", 1, 0, 1, True, 0),
        (3, "a", 0, 0, 0, False, 0),
    ]
    assert load() == expected
    rows = sorted((r.run_date.day, r.page_id, r.question_title) for r in table.read_all().collect())
    assert rows == [(1, "p1", "t"), (1, "p2", "newer"), (2, "p3", "t")]
    assert load() == [(*row[:6], 0) for row in expected]
    assert table.read_all().count() == 3


def facts(spark, *rows):
    return spark.createDataFrame(
        [("t", difficulty, day and dt.datetime.fromisoformat(day), "p", tags) for day, difficulty, tags in rows], FACT_SCHEMA
    )


def test_refresh_counts_each_fact_once(spark, monkeypatch):
    root = scratch()
    tables = ReportTables(spark, root)
    companies = spark.createDataFrame([("A", 10), ("B", None), (None, 0), (None, 0)], totals_schema("company"))
    tables.seed(companies, spark.createDataFrame([("Easy", 5)], totals_schema("difficulty")))
    day1 = [("2022-01-01 23:59:59", "Easy", ["A"]), ("2022-01-02 00:00:00", "Easy", ["A", "A", "B", "C"]), (None, "Easy", ["A"]),
            ("2022-01-03 10:00:00", "Hard", ["A"])]

    def now(name):
        return sorted((tuple(r) for r in tables.table(name).collect()), key=repr)

    with monkeypatch.context() as patched:
        patched.setattr(ReportTables, "write", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            tables.refresh(facts(spark, *day1))
    for _ in range(2):
        tables.refresh(facts(spark, *day1))
        assert now("companies_solved") == sorted([("A", 12), ("B", None), ("C", 1), (None, 0), (None, 0)], key=repr)
        assert now("ques_difficulty") == [("Easy", 6)]
        assert now("daily_solved") == [(dt.date(2022, 1, 2), 1)]
        assert now("max_date") == [(dt.date(2022, 1, 2),)]
    assert tables.refresh(facts(spark, *day1, ("2022-01-03 11:00:00", None, []), ("2022-01-09 00:00:00", "Easy", ["C"])))
    assert now("ques_difficulty") == sorted([("Easy", 6), ("Hard", 1), (None, 0)], key=repr)
    assert now("daily_solved") == [(dt.date(2022, 1, 2), 1), (dt.date(2022, 1, 3), 2)]
    assert now("max_date") == [(dt.date(2022, 1, 8),)]
    assert not tables.refresh(facts(spark))
    database = f"reports_{abs(hash(root))}"
    tables.publish(database, f"{root}/catalog")
    assert [tuple(r) for r in spark.table(f"{database}.max_date").collect()] == now("max_date")


def test_refresh_of_stored_tables_twice(spark, sf_small):
    root = scratch()
    first = sorted(map(repr, reporting_tables_refresh(spark, sf_small, root).collect()))
    assert sorted(map(repr, reporting_tables_refresh(spark, sf_small, root).collect())) == first
