"""Streaming jobs: many micro-batches, stops and restarts give the batch result."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from solvelog.schemas import FACT_SCHEMA, RESPONSE_LINE_SCHEMA, STAGING_SCHEMA
from solvelog.sinks.rejects import REJECTS_SCHEMA
from solvelog.sinks.snapshots import SnapshotTable
from solvelog.sinks.totals import TotalsTable
from solvelog.sources.tables import read_totals
from solvelog.streaming import counters, ingest, quarantine, sessions, windows
from solvelog.streaming.common import stream_files, stream_table
from tests.helpers import scratch, split_table
from tests.oracle import assert_same_rows, rows_of_spark, rows_of_sql


def land(src_dir, name, folder, parts, upto):
    """Land the first `upto` of `parts` slices of a table into `folder`."""
    tmp = scratch()
    paths = split_table(os.path.join(src_dir, f"{name}.parquet"), tmp, name, parts)
    for p in paths[:upto]:
        os.link(p, os.path.join(folder, os.path.basename(p)))
    return paths


def land_rest(paths, folder):
    for p in paths:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


@pytest.mark.parametrize(
    "stored,key,delta,sql",
    [
        ("company_totals", "company", counters.company_delta, counters.STREAM_COMPANY_TOTALS_SQL),
        ("difficulty_totals", "difficulty", counters.difficulty_delta, counters.STREAM_DIFFICULTY_TOTALS_SQL),
    ],
)
def test_totals_across_batches_and_restart(spark, odd_dir, stored, key, delta, sql):
    root = scratch()
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    paths = land(odd_dir, "question_facts", inbox, 5, 2)
    totals = TotalsTable(spark, f"{root}/{stored}", key)
    totals.seed(read_totals(spark, odd_dir, stored, key))
    stream = stream_files(spark, inbox, FACT_SCHEMA, max_files=1)
    counters.start_totals_stream(stream, totals, delta).awaitTermination()
    assert totals.current_version() == 2
    land_rest(paths, inbox)
    stream = stream_files(spark, inbox, FACT_SCHEMA, max_files=1)
    counters.start_totals_stream(stream, totals, delta).awaitTermination()
    assert totals.current_version() == 5
    assert_same_rows(rows_of_spark(totals.read()), rows_of_sql(odd_dir, sql))


def test_replayed_totals_batch_is_skipped(spark, odd_dir):
    root = scratch()
    totals = TotalsTable(spark, f"{root}/t", "company")
    totals.seed(read_totals(spark, odd_dir, "company_totals", "company"))
    facts = spark.read.parquet(f"{odd_dir}/question_facts.parquet")
    d = counters.company_delta(facts)
    assert totals.apply(d, 1, null_safe=True)
    first = sorted(map(tuple, totals.read().collect()), key=repr)
    assert not totals.apply(d, 1, null_safe=True)
    assert sorted(map(tuple, totals.read().collect()), key=repr) == first


def run_ingest(spark, inbox, data_dir, pages):
    lines = stream_files(spark, inbox, RESPONSE_LINE_SCHEMA, max_files=1)
    earlier = stream_table(spark, data_dir, "loaded_questions", STAGING_SCHEMA)
    ingest.start_ingest(lines, earlier, pages).awaitTermination()


def data_files(folder):
    found = {}
    for at, _, names in os.walk(folder):
        found |= {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for name in names}
    return found


def test_ingest_across_batches_and_restart(spark, odd_dir):
    root = scratch()
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    paths = land(odd_dir, "api_responses", inbox, 4, 2)
    pages = ingest.IngestedPages(spark, root)
    run_ingest(spark, inbox, odd_dir, pages)
    before = data_files(f"{root}/staging")
    land_rest(paths, inbox)
    run_ingest(spark, inbox, odd_dir, pages)
    after = data_files(f"{root}/staging")
    assert before == {name: after[name] for name in before}, "later batches only add files"
    assert_same_rows(rows_of_spark(pages.read()), rows_of_sql(odd_dir, ingest.STREAM_QUESTION_INGEST_SQL))
    assert_same_rows(
        rows_of_spark(pages.rejects().select("response_id", "page_id", "reject_reason")),
        rows_of_sql(odd_dir, quarantine.STREAM_REJECTS_QUARANTINE_SQL),
    )


def page_json(page_id, title, edited, created="2024-05-01T10:00:00.000Z"):
    """A page made up for the test."""
    named = {"select": {"name": "x"}}
    return {
        "id": page_id, "created_time": created, "last_edited_time": edited, "url": f"url-{page_id}",
        "properties": {
            "Questions": {"title": [{"text": {"content": title}}]}, "Difficulty": named, "Platform": named,
            "question_type": named, "Status": {"status": {"name": "Solved"}},
        },
    }


def land_pages(inbox, number, *pages):
    body = json.dumps({"results": list(pages), "has_more": False})
    fetched = dt.datetime(2024, 6, 1, number, tzinfo=dt.timezone.utc)
    columns = {"response_id": [number], "database_id": ["db"], "status_code": pa.array([200], pa.int32()),
               "fetched_at": pa.array([fetched], pa.timestamp("us", "UTC")), "body": [body]}
    pq.write_table(pa.table(columns), os.path.join(inbox, f"{number:03d}.parquet"))


def test_ingest_keeps_the_newest_version_and_survives_a_stop(spark):
    root = scratch()
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    os.makedirs(f"{root}/loaded_questions.parquet")
    known = ("known", "old", "x", dt.datetime(2024, 1, 1), "x", "", "x", None, "Solved", "u", dt.date(2024, 1, 1))
    spark.createDataFrame([known], STAGING_SCHEMA).write.mode("append").parquet(f"{root}/loaded_questions.parquet")
    land_pages(inbox, 1, page_json("a", "first", "2024-05-02"), page_json("known", "again", "2024-05-02"))
    land_pages(inbox, 2, page_json("a", "second", "2024-05-03", "2024-05-04T10:00:00.000Z"), page_json("b", "b", "2024-05-02"))
    land_pages(inbox, 3, page_json("a", "older", "2024-05-01"), page_json("b", "b", "2024-05-02"))
    land_pages(inbox, 4, page_json("a", "third", "2024-05-05"), page_json("bad", None, "2024-05-05"))
    pages = ingest.IngestedPages(spark, root)
    write = pages.rejected.write

    def stop_in_third_batch(rows, version):
        if version == 2:
            raise RuntimeError("stopped on purpose")
        return write(rows, version)

    pages.rejected.write = stop_in_third_batch
    with pytest.raises(Exception, match="stopped on purpose"):
        run_ingest(spark, inbox, root, pages)
    found = {r.page_id: r.question_title for r in pages.read().collect()}
    assert found == {"a": "second", "b": "b"}
    pages.rejected.write = write
    run_ingest(spark, inbox, root, pages)
    assert sorted((r.page_id, r.question_title) for r in pages.read().collect()) == [("a", "third"), ("b", "b")]
    assert [(r.page_id, r.reject_reason) for r in pages.rejects().collect()] == [("bad", "question_title")]


def test_quarantine_and_daily_counts_across_batches_and_restart(spark, odd_dir):
    root = scratch()
    for name in ("lines", "pages"):
        os.makedirs(os.path.join(root, name))
    lines = land(odd_dir, "api_responses", f"{root}/lines", 3, 1)
    fetched = land(odd_dir, "question_pages", f"{root}/pages", 3, 1)
    rejects = SnapshotTable(spark, f"{root}/rejects", REJECTS_SCHEMA)
    counts = SnapshotTable(spark, f"{root}/counts", windows.DAILY_PAGES_SCHEMA)
    schema = spark.read.parquet(f"{odd_dir}/question_pages.parquet").schema
    for _ in range(2):
        stream = stream_files(spark, f"{root}/lines", RESPONSE_LINE_SCHEMA, max_files=1)
        quarantine.start_quarantine(stream, rejects, f"{root}/ck1").awaitTermination()
        stream = stream_files(spark, f"{root}/pages", schema, max_files=1)
        windows.start_daily_pages(stream, counts, f"{root}/ck2").awaitTermination()
        land_rest(lines, f"{root}/lines")
        land_rest(fetched, f"{root}/pages")
    found = rejects.read_all().select("response_id", "page_id", "reject_reason")
    assert_same_rows(rows_of_spark(found), rows_of_sql(odd_dir, quarantine.STREAM_REJECTS_QUARANTINE_SQL))
    assert_same_rows(rows_of_spark(counts.read()), rows_of_sql(odd_dir, windows.STREAM_DAILY_PAGE_COUNTS_SQL))


def test_sessions_across_batches(spark, odd_dir):
    root = scratch()
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    paths = land(odd_dir, "question_facts", inbox, 4, 1)
    result = SnapshotTable(spark, f"{root}/sessions", sessions.SESSIONS_SCHEMA)
    stream = stream_files(spark, inbox, FACT_SCHEMA, max_files=1)
    sessions.start_sessions(stream, result, f"{root}/ck").awaitTermination()
    land_rest(paths, inbox)
    stream = stream_files(spark, inbox, FACT_SCHEMA, max_files=1)
    sessions.start_sessions(stream, result, f"{root}/ck").awaitTermination()
    assert_same_rows(rows_of_spark(result.read()), rows_of_sql(odd_dir, sessions.STREAM_SESSION_ACTIVITY_SQL))


def test_sessions_split_at_exactly_thirty_minutes(spark):
    rows = [("2024-01-01 00:00:00",), ("2024-01-01 00:29:59",), ("2024-01-01 00:59:58",),
            ("2024-01-01 01:29:58",), ("2024-01-01 01:59:00",), ("2024-01-01 01:59:00",)]
    facts = spark.createDataFrame(rows, "t string").selectExpr("cast(t as timestamp_ntz) as created_at")
    got = sorted((str(r.session_start), r.questions) for r in sessions.study_sessions(facts).collect())
    assert got == [("2024-01-01 00:00:00", 3), ("2024-01-01 01:29:58", 3)]
