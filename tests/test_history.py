"""Page histories, the unsolved backlog and cleaned facts, with rows made up for the tests."""

import datetime as dt
import random

from solvelog.plans.history import clean_question_facts, outdated_staging_values, page_version_history, unsolved_backlog
from solvelog.plans.loads import upsert_page_versions
from solvelog.plans.staging import problem_catalogue
from solvelog.schemas import FACT_SCHEMA, PAGE_DDL, STAGING_SCHEMA
from tests.helpers import scratch


def store_pages(spark, versions):
    """versions: (id, last_edited_time, hour of the fetch, status)."""

    def page(page_id, edited, hour, status):
        properties = (None, None, None, None, None, None, None if status is None else ((status,),))
        return (page_id, "t", edited, None, properties, "u", dt.datetime(2024, 6, 1, hour))

    folder = scratch()
    rows = [page(*version) for version in versions]
    spark.createDataFrame(rows, f"{PAGE_DDL}, fetched_at timestamp").write.parquet(f"{folder}/question_pages.parquet")
    return folder


VERSIONS = [
    ("a", "2024-01-01T10:00", 1, "UnSolved"),
    ("a", "2024-01-01T10:00", 1, "UnSolved"),  # fetched again
    ("a", "2024-01-01T12:00", 1, "UnSolved"),  # nothing changed
    ("a", "2024-01-03T09:00", 2, "UnSolved"),
    ("a", "2024-01-03T09:00", 3, "Solved"),  # the later copy counts
    ("a", "2024-01-05T09:00", 3, "UnSolved"),
    ("b", "2024-01-03T01:00", 1, None),
    ("b", "2024-01-03T02:00", 1, "Solved"),
    ("c", "2024-02-30T02:00", 1, "Solved"),  # no real date
    (None, "2024-01-03T02:00", 1, "Solved"),
]


def test_periods_join_without_gaps(spark):
    folder = store_pages(spark, VERSIONS)
    found = [(r.page_id, r.question_status, r.valid_from, r.valid_to, r.is_current) for r in page_version_history(spark, folder).collect()]
    assert sorted(found, key=lambda r: r[:1] + r[2:3]) == [
        ("a", "UnSolved", "2024-01-01T10:00", "2024-01-03T09:00", False),
        ("a", "Solved", "2024-01-03T09:00", "2024-01-05T09:00", False),
        ("a", "UnSolved", "2024-01-05T09:00", None, True),
        ("b", None, "2024-01-03T01:00", "2024-01-03T02:00", False),
        ("b", "Solved", "2024-01-03T02:00", None, True),
        ("c", "Solved", "2024-02-30T02:00", None, True),
    ]


def test_backlog_at_the_end_of_each_day(spark):
    found = [(r.date.day, r.unsolved, r.solved) for r in unsolved_backlog(spark, store_pages(spark, VERSIONS)).orderBy("date").collect()]
    assert found == [(1, 1, 0), (3, 0, 2), (5, 1, 1)]


def test_one_spelling_per_name(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [
        ("q", "Easy", at, "site", ["Acme", "acme ", "Zed", None]),
        ("q", "easy", at, "Site", ["acme ", "N/A"]),
        ("q", "Easy ", None, None, ["Acme"]),
        ("q", None, at, "site ", None),
        (None, "Hard", at, "x", []),
        ("q", "Easy", at, "x", [None]),
    ]
    random.Random(1).shuffle(rows)
    folder = scratch()
    spark.createDataFrame(rows, FACT_SCHEMA).write.parquet(f"{folder}/question_facts.parquet")
    expected = [
        ("q", "Easy", at, "Site", ["Acme", "Zed"]),  # three equally frequent spellings: the smallest
        ("q", "Easy", at, "Site", ["Acme", "N/A"]),
        ("q", "Easy", None, None, ["Acme"]),
        ("q", None, at, "Site", None),
        (None, "Hard", at, "x", []),
        ("q", "Easy", at, "x", []),
    ]
    once = clean_question_facts(spark, folder)
    assert sorted(map(str, map(tuple, once.collect()))) == sorted(map(str, expected))
    again = scratch()
    once.write.parquet(f"{again}/question_facts.parquet")
    assert sorted(map(str, clean_question_facts(spark, again).collect())) == sorted(map(str, once.collect()))


def test_nothing_is_outdated_after_an_upsert(spark, odd_dir):
    assert outdated_staging_values(spark, odd_dir).count() > 0
    folder = scratch()
    spark.read.parquet(f"{odd_dir}/question_pages.parquet").write.parquet(f"{folder}/question_pages.parquet")
    upsert_page_versions(spark, odd_dir).write.parquet(f"{folder}/loaded_questions.parquet")
    assert outdated_staging_values(spark, folder).count() == 0


def test_each_problem_is_listed_once(spark):
    def row(page_id, title, company, link, status, url, day):
        return (page_id, title, "Easy", dt.datetime(2024, 1, day), "x", company, "x", link, status, url, dt.date(2024, 1, day))

    rows = [
        row("a", "Two sums", "Zed | Acme", "link", "UnSolved", "u1", 3),
        row("a", "Two sums", "Zed | Acme", "link", "UnSolved", "u1", 3),
        row("", "2 sums", "Acme", "link", "Solved", "u2", 1),
        row("b", None, "", "", None, "u3", 2),
        row("", "No link", "N/A", None, "solved", "u4", 2),
        row(None, "Lost", None, None, "Solved", None, 5),
    ]
    folder = scratch()
    spark.createDataFrame(rows, STAGING_SCHEMA).write.parquet(f"{folder}/loaded_questions.parquet")
    found = sorted((tuple(r) for r in problem_catalogue(spark, folder).collect()), key=lambda r: r[0] or "")
    assert found == [
        (None, ["Lost"], [], 0, True, dt.date(2024, 1, 5), dt.date(2024, 1, 5)),
        ("b", [], [], 1, False, dt.date(2024, 1, 2), dt.date(2024, 1, 2)),
        ("link", ["2 sums", "Two sums"], ["Acme", "Zed"], 2, True, dt.date(2024, 1, 1), dt.date(2024, 1, 3)),
        ("u4", ["No link"], ["N/A"], 1, False, dt.date(2024, 1, 2), dt.date(2024, 1, 2)),
    ]
