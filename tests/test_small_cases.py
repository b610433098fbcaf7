"""Hand-built rows for the boundaries of the cutoff, nulls, tag arrays and the load bound."""

import datetime as dt
import json

from pyspark.sql import functions as F

from solvelog.functions.pages import parse_created
from solvelog.operators.filters import created_after, date_after
from solvelog.operators.rollups import count_by, count_by_tag, daily_counts
from solvelog.plans import responses
from solvelog.plans.facts import activity_rollup, company_counts, top10_companies
from solvelog.plans.loads import classify_lines, load_pages
from solvelog.schemas import FACT_SCHEMA, RESPONSE_LINE_SCHEMA, STAGING_SCHEMA
from solvelog.sinks.rejects import RejectsTable
from solvelog.sinks.staging import StagingTable
from solvelog.sources.responses import decode_lines, response_pages
from solvelog.streaming.counters import stream_company_totals
from tests.helpers import scratch


def facts(spark, rows):
    return spark.createDataFrame(
        [(t, d, None if c is None else dt.datetime.fromisoformat(c), "p", tags) for t, d, c, tags in rows],
        FACT_SCHEMA,
    )


def test_cutoff_boundary_and_nulls(spark):
    df = facts(
        spark,
        [
            ("a", "Easy", "2021-01-01 23:59:59", ["x"]),
            ("b", "Easy", "2021-01-02 00:00:00", ["x", "x", None]),
            ("c", None, None, ["y"]),
            ("d", "Hard", "2022-05-05 10:00:00", []),
            ("e", None, "2022-05-05 11:00:00", None),
        ],
    )
    kept = date_after(df)
    assert sorted(r.question_title for r in kept.collect()) == ["b", "d", "e"]
    tags = {r.company: r.question_solved for r in count_by_tag(kept).collect()}
    assert tags == {"x": 2, None: 0}
    diffs = {r.difficulty: r.question_solved for r in count_by(kept, "difficulty").collect()}
    assert diffs == {"Easy": 1, "Hard": 1, None: 0}
    daily = {r.date: r.daily_solved for r in daily_counts(df).collect()}
    assert daily == {dt.date(2021, 1, 1): 1, dt.date(2021, 1, 2): 1, dt.date(2022, 5, 5): 2, None: 0}


def test_created_after_is_strict(spark):
    df = facts(spark, [("a", "Easy", "2024-06-30 00:00:00", []), ("b", "Easy", "2024-06-30 00:00:00.000001", [])])
    assert [r.question_title for r in created_after(df, "2024-06-30").collect()] == ["b"]


def page(pid, created, edited, title="Q", difficulty="Easy"):
    return {
        "object": "page",
        "id": pid,
        "created_time": created,
        "last_edited_time": edited,
        "parent": {"type": "database_id", "database_id": "db"},
        "properties": {
            "Questions": {"title": [{"text": {"content": title}}]},
            "Difficulty": {"select": {"name": difficulty}},
            "Platform": {"select": {"name": "site"}},
            "Company": {"multi_select": [{"name": "Acme"}]},
            "question_type": {"select": {"name": "SQL"}},
            "question_link": {"url": None},
            "Status": {"status": {"name": "Solved"}},
        },
        "url": f"https://example.com/{pid}",
    }


def lines(spark, bodies):
    fetched = dt.datetime(2024, 10, 1, 6, 0, tzinfo=dt.timezone.utc)
    rows = [(i, "db", None, status, fetched + dt.timedelta(seconds=i), body) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, RESPONSE_LINE_SCHEMA)


def test_load_bound_midnight_late_pages_and_versions(spark):
    root = scratch()
    staging = StagingTable(spark, f"{root}/staging")
    existing = [("old", "Q", "Easy", dt.datetime(2024, 9, 30, 8, 0), "site", "Acme", "SQL", None, "Solved",
                 "https://example.com/old", dt.date(2024, 9, 30))]
    staging.ensure(seed=spark.createDataFrame(existing, STAGING_SCHEMA))
    body = {
        "object": "list",
        "results": [
            page("midnight", "2024-09-30T00:00:00.000Z", "2024-09-30T00:01:00.000Z"),
            page("late", "2024-09-29T23:59:59.999Z", "2024-09-30T00:01:00.000Z"),
            page("old", "2024-09-30T08:00:00.000Z", "2024-09-30T09:00:00.000Z"),
            page("twice", "2024-10-01T10:00:00.000Z", "2024-10-01T10:05:00.000Z", title="first"),
            page("twice", "2024-10-01T10:00:00.000Z", "2024-10-01T11:05:00.000Z", title="second"),
            page("bad", "2024-10-01T10:00:00Z", "2024-10-01T10:05:00.000Z"),
        ],
        "next_cursor": None,
        "has_more": False,
    }
    # Made-up responses for the test: one good body, one error body, one truncated body.
    landed = lines(spark, [(200, json.dumps(body)), (503, '{"object":"error"}'), (200, '{"object":"list","res')])
    rejects = RejectsTable(spark, f"{root}/rejects")
    result = load_pages(spark, classify_lines(landed), staging, rejects, f"{root}/r1")
    got = {r.page_id: r.question_title for r in result.written.collect()}
    assert got == {"midnight": "Q", "twice": "second"}
    summary = result.summary.collect()[0].asDict()
    assert summary == {"lines": 3, "undecodable": 1, "pages": 6, "rejected": 1, "before_bound": 1,
                       "already_loaded": 1, "written": 2, "wrote": True}
    reasons = sorted((r.page_id or "", r.reject_reason) for r in rejects.read().collect())
    assert reasons == [("", "malformed_response"), ("bad", "created_at")]
    again = load_pages(spark, classify_lines(landed), staging, rejects, f"{root}/r2")
    assert again.written.count() == 0
    assert rejects.read().count() == 2
    assert staging.read().where(F.col("page_id") == "midnight").count() == 1


def test_one_mistyped_field_costs_no_page(spark):
    """Bodies made up for the test: lines whose fields have the wrong type, or text after the object."""
    bodies = [
        '{"results":[{"id":"a"},{"id":"b"}],"has_more":"yes","next_cursor":7}',
        '{"results":{"id":"c"},"has_more":true}',
        '{"results":[{"id":"d"}],"has_more":true,"next_cursor":"x"} trailing',
        '{"results":[{"id":"e"}],"has_more":false,"next_cursor":null}\n',
        '{"results":[]}',
        '{"object":"error"}',
        "",
    ]
    lines = spark.createDataFrame([(k, body) for k, body in enumerate(bodies)], "response_id long, body string")
    decoded = decode_lines(lines)
    pages = response_pages(decoded, "response_id", "has_more", "next_cursor").orderBy("response_id", "position")
    assert [(r.response_id, r.position, r.id, r.has_more, r.next_cursor) for r in pages.collect()] == [
        (0, 0, "a", None, "7"), (0, 1, "b", None, "7"), (3, 0, "e", False, None),
    ]
    assert [r.has_results for r in decoded.orderBy("response_id").collect()] == [True, False, False, True, True, False, False]


def test_creation_times_end_with_the_zone(spark):
    texts = ["2024-02-29T10:00:00.000Z", "2024-02-29T10:00:00.000Z\n", "0000-01-01T10:00:00.000Z", "2023-02-29T10:00:00.0Z"]
    times = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_created("t")).collect()
    assert [row[0] is not None for row in times] == [True, False, False, False]


def test_rollup_counts_by_hand(spark):
    rows = [
        ("a", "Easy", "2021-01-02 00:00:00", ["x", "x", None]),
        ("a", None, "2021-01-02 05:00:00", None),
        ("b", "Easy", "2021-01-03 00:00:00", ["y"]),
        ("c", "Easy", "2021-01-01 23:59:59", ["x"]),
        ("d", "Easy", None, ["x"]),
    ]
    folder = scratch()
    facts(spark, rows).write.parquet(f"{folder}/question_facts.parquet")
    found = {(r.grouping, r.date and r.date.day, r.difficulty, r.company): r.questions for r in activity_rollup(spark, folder).collect()}
    assert found == {
        ("day", 2, None, None): 2, ("day", 3, None, None): 1, ("difficulty", None, "Easy", None): 2,
        ("difficulty", None, None, None): 1, ("company", None, None, "x"): 2, ("company", None, None, "y"): 1,
        ("all", None, None, None): 3,
    }
    none = activity_rollup(spark, folder, cutoff="2030-01-01").collect()
    assert [tuple(r) for r in none] == [("all", None, None, None, 0)]


def test_ties_at_the_last_rank_all_stay(spark):
    tags = [["a"] * 5, ["b"] * 4, ["N/A"] * 9, [None], [f"t{k}" for k in range(40)]]
    folder = scratch()
    facts(spark, [("q", "Easy", "2024-01-01 00:00:00", t) for t in tags]).write.parquet(f"{folder}/question_facts.parquet")
    ranked = [(r.company, r.question_solved, r.rank) for r in top10_companies(spark, folder).collect()]
    assert ranked == [("a", 5, 1), ("b", 4, 2), *((t, 1, 3) for t in sorted(tags[4]))]
    assert [r.company for r in top10_companies(spark, folder, k=2).collect()] == ["a", "b"]


def test_company_counts_by_hand(spark):
    folder = scratch()
    rows = [
        ("a", "Easy", "2021-01-02 00:00:00", ["x", "x", None, "X", " x"]),
        ("a", "Easy", "2021-01-02 00:00:00", ["x"]),
        ("b", "Easy", "2021-01-01 23:59:59", ["x", "y"]),
        ("c", "Easy", "2022-01-01 00:00:00", ["N/A"]),
        ("d", "Easy", "2022-01-01 00:00:00", []),
        ("e", "Easy", None, ["x"]),
    ]
    facts(spark, rows).write.parquet(f"{folder}/question_facts.parquet")
    found = {r.company: r.question_solved for r in company_counts(spark, folder).collect()}
    assert found == {"x": 3, "X": 1, " x": 1, "N/A": 1, None: 0}


def test_streams_read_a_folder_like_a_file(spark, sf_small):
    """A table stored as part files gives the same totals as one file."""
    folder = scratch()
    for name in ("question_facts", "company_totals"):
        table = spark.read.parquet(f"{sf_small}/{name}.parquet")
        table.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    one, many = (sorted(map(str, stream_company_totals(spark, d).collect())) for d in (sf_small, folder))
    assert one == many


def test_only_one_object_with_an_array_of_results_counts(spark):
    """Bodies made up for the test, each wrong in one way."""
    bodies = {
        '{"results":[{"id":"a"}]} junk}': (False, False),
        '{"results":[{"id":"a"}]}, {"results":[]}': (False, False),
        '[{"results":[{"id":"a"}]}]': (False, False),
        '{"results":"[{}]"}': (True, False),
        '{"results":null}': (True, False),
        '{"results":[{"id":"a","id":"b"}],"results":[]}': (True, True),
        '  {"results":[null, 3, "text", {"properties":"text"}]}\n': (True, True),
        "null": (False, False),
        "": (False, False),
    }
    lines = spark.createDataFrame([(body,) for body in bodies] + [(None,)], "body string")
    found = {r.body: (r.parses_object, r.has_results) for r in decode_lines(lines).collect()}
    assert found == bodies | {None: (False, False)}


def test_bodies_are_parsed_once(spark, sf_small):
    for job in (responses.decode_responses, responses.response_status_summary, responses.cursor_chain_gaps):
        plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("parseJson") == 1
