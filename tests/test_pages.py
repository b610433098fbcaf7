"""Page flattening and validation on hand-built pages, one quirk per page."""

import json

import pytest
from pyspark.sql import functions as F

from solvelog.operators.flatten import flatten_pages, split_rejects, with_reject_reason
from solvelog.schemas import PAGE_DDL


def sample_page(**changes):
    # A made-up page for the tests; each case below alters or corrupts one part of it.
    page = {
        "id": "page-1",
        "created_time": "2024-01-05T10:30:00.000Z",
        "url": "https://example.com/p/1",
        "properties": {
            "Questions": {"title": [{"text": {"content": "Running totals"}}]},
            "Difficulty": {"select": {"name": "Easy"}},
            "Platform": {"select": {"name": "practice-site"}},
            "Company": {"multi_select": [{"name": "Acme Corp"}, {"name": "Globex"}]},
            "question_type": {"select": {"name": "SQL"}},
            "question_link": {"url": "https://example.com/q/1"},
            "Status": {"status": {"name": "Solved"}},
        },
    }
    for path, value in changes.items():
        target = page
        keys = path.split(".")
        for k in keys[:-1]:
            target = target[k]
        if value is DROP:
            target.pop(keys[-1], None)
        else:
            target[keys[-1]] = value
    return page


DROP = object()


def flatten_one(spark, page):
    df = spark.createDataFrame([(json.dumps(page),)], "raw string")
    parsed = df.select(F.from_json("raw", PAGE_DDL).alias("p")).select("p.*")
    return with_reject_reason(flatten_pages(parsed)).collect()[0]


def test_sample_page(spark):
    row = flatten_one(spark, sample_page())
    assert row.page_id == "page-1"
    assert row.question_title == "Running totals"
    assert row.company == "Acme Corp | Globex"
    assert str(row.created_at) == "2024-01-05 10:30:00"
    assert str(row.created_date) == "2024-01-05"
    assert row.reject_reason is None


CASES = [
    ({"properties.Extra": {"select": {"name": "x"}}}, {"reject_reason": None}),
    ({"properties.Company.multi_select": []}, {"company": "", "reject_reason": None}),
    ({"properties.Questions.title": [{"text": {"content": "First"}}, {"text": {"content": "Second"}}]},
     {"question_title": "First"}),
    ({"id": DROP}, {"page_id": "", "reject_reason": None}),
    ({"id": None}, {"page_id": ""}),
    ({"properties.question_link": {"url": None}}, {"question_link": None, "reject_reason": None}),
    ({"properties.question_link": DROP}, {"question_link": None, "reject_reason": None}),
    ({"properties.Company": DROP}, {"company": "", "reject_reason": None}),
    ({"properties.Company.multi_select": [{"name": None}, {"name": "B"}, {"name": "B"}]}, {"company": "B | B"}),
    ({"properties.Company.multi_select": [{"name": "A | B"}]}, {"company": "A | B"}),
    ({"properties.Questions.title": []}, {"reject_reason": "question_title"}),
    ({"properties.Questions.title": [{"plain": "x"}]}, {"reject_reason": "question_title"}),
    ({"properties.Difficulty": {"select": None}}, {"reject_reason": "difficulty"}),
    ({"properties.Difficulty": {"select": {"name": None}}}, {"reject_reason": "difficulty"}),
    ({"properties.Difficulty": DROP}, {"reject_reason": "difficulty"}),
    ({"url": DROP}, {"reject_reason": "page_url"}),
    ({"created_time": "2024-01-05T10:30:00Z"}, {"reject_reason": "created_at"}),
    ({"created_time": "2024-01-05T10:30:00.1234567Z"}, {"reject_reason": "created_at"}),
    ({"created_time": "2024-01-05T10:30:00.123+02:00"}, {"reject_reason": "created_at"}),
    ({"created_time": "2024-02-30T10:30:00.123Z"}, {"reject_reason": "created_at"}),
    ({"created_time": "2024-01-05T10:30:00.123456Z"}, {"reject_reason": None}),
    ({"created_time": "2024-01-05T10:30:00.5Z"}, {"reject_reason": None}),
    ({"properties.Platform": {"select": None}, "properties.Difficulty": {"select": None}},
     {"reject_reason": "difficulty"}),
    ({"properties.Status": {"status": None}}, {"reject_reason": "question_status"}),
    ({"properties.question_type": {"select": None}}, {"reject_reason": "question_type"}),
    ({"properties.Questions.title": [{"text": {"content": "  Trailing  "}}]}, {"question_title": "  Trailing  "}),
]


@pytest.mark.parametrize("changes,expected", CASES)
def test_page_quirks(spark, changes, expected):
    row = flatten_one(spark, sample_page(**changes))
    for col, value in expected.items():
        assert row[col] == value, (col, row[col], value)


def test_parse_is_independent_of_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = flatten_one(spark, sample_page(created_time="2024-03-10T02:30:00.000Z"))
        assert str(row.created_at) == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_valid_plus_rejected_is_everything(spark, odd_dir):
    pages = spark.read.parquet(f"{odd_dir}/question_pages.parquet")
    good, bad = split_rejects(flatten_pages(pages))
    assert good.count() + bad.count() == pages.count()
    assert bad.where(F.col("reject_reason").isNull()).count() == 0
