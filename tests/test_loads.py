"""Incremental loads, repairs and upserts against a staging table built from the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from solvelog.plans.loads import (
    classify_lines,
    classify_page_rows,
    incremental_question_load,
    load_pages,
    upsert_pages,
)
from solvelog.plans.staging import dedupe_staging
from solvelog.sinks.rejects import RejectsTable
from solvelog.sinks.staging import StagingTable
from solvelog.sources.tables import read_loaded, read_pages, read_response_lines
from tests.helpers import scratch


def fresh_staging(spark, data_dir):
    root = scratch()
    table = StagingTable(spark, f"{root}/staging")
    assert table.ensure(seed=read_loaded(spark, data_dir))
    assert not table.ensure()
    return table, RejectsTable(spark, f"{root}/rejects"), root


def stored_files(folder):
    """Every data file under a folder, with its time of writing."""
    found = (os.path.join(top, name) for top, _, names in os.walk(folder) for name in names if name.startswith("part-"))
    return {path: os.stat(path).st_mtime_ns for path in found}


def test_second_load_adds_nothing(spark, odd_dir):
    staging, rejects, root = fresh_staging(spark, odd_dir)
    first = load_pages(spark, classify_lines(read_response_lines(spark, odd_dir)), staging, rejects, f"{root}/r1")
    written = first.written.count()
    assert written > 0
    summary = first.summary.collect()[0]
    assert summary.written == written and summary.wrote
    repeats = summary.pages - summary.rejected - summary.before_bound - summary.already_loaded - summary.written
    assert repeats >= 0
    rows, rejected = staging.read().count(), rejects.read().count()
    second = load_pages(spark, classify_lines(read_response_lines(spark, odd_dir)), staging, rejects, f"{root}/r2")
    assert second.written.count() == 0
    assert not second.summary.collect()[0].wrote
    assert staging.read().count() == rows
    assert rejects.read().count() == rejected


def test_loaded_keys_are_unique_and_new(spark, odd_dir):
    staging, rejects, root = fresh_staging(spark, odd_dir)
    before = read_loaded(spark, odd_dir)
    out = load_pages(spark, classify_lines(read_response_lines(spark, odd_dir)), staging, rejects, f"{root}/r1").written
    key = F.when(F.col("page_id") == "", F.col("page_url")).otherwise(F.col("page_id"))
    keys = out.select(key.alias("k"))
    assert keys.distinct().count() == keys.count()
    old = before.select(key.alias("k"))
    assert keys.join(old, "k", "left_semi").count() == 0
    assert out.where(F.col("created_date") != F.to_date("created_at")).count() == 0


def test_empty_batch_writes_nothing(spark, odd_dir):
    staging, rejects, root = fresh_staging(spark, odd_dir)
    files_before = sum(len(f) for _, _, f in os.walk(staging.path))
    lines = read_response_lines(spark, odd_dir).where(F.lit(False))
    result = load_pages(spark, classify_lines(lines), staging, rejects, f"{root}/r1")
    assert result.written.count() == 0
    assert sum(len(f) for _, _, f in os.walk(staging.path)) == files_before


def test_empty_staging_reads_everything(spark, odd_dir):
    root = scratch()
    staging = StagingTable(spark, f"{root}/staging")
    staging.ensure()
    assert staging.read().count() == 0
    rejects = RejectsTable(spark, f"{root}/rejects")
    result = load_pages(spark, classify_lines(read_response_lines(spark, odd_dir)), staging, rejects, f"{root}/r1")
    summary = result.summary.collect()[0]
    assert summary.before_bound == 0 and summary.already_loaded == 0
    assert result.written.count() > 0


def test_repair_fills_days_without_duplicates(spark, odd_dir):
    staging, rejects, root = fresh_staging(spark, odd_dir)
    pages = read_pages(spark, odd_dir)
    first = load_pages(spark, classify_page_rows(pages), staging, rejects, f"{root}/r1", start="2024-09-01 00:00:00")
    assert first.written.where(F.col("created_at") < F.lit("2024-09-01").cast("timestamp_ntz")).count() == 0
    again = load_pages(spark, classify_page_rows(pages), staging, rejects, f"{root}/r2", start="2024-09-01 00:00:00")
    assert again.written.count() == 0


def test_upsert_twice_changes_nothing(spark, odd_dir):
    staging, _, root = fresh_staging(spark, odd_dir)
    classified = classify_page_rows(read_pages(spark, odd_dir))
    upsert_pages(spark, classified, staging, f"{root}/u1")
    once = sorted(map(tuple, staging.read().collect()), key=repr)
    upsert_pages(spark, classified, staging, f"{root}/u2")
    twice = sorted(map(tuple, staging.read().collect()), key=repr)
    assert once == twice


def test_dedupe_rewrites_only_days_with_repeats(spark, odd_dir):
    staging, _, root = fresh_staging(spark, odd_dir)
    all_rows = staging.read()
    distinct = all_rows.distinct().count()
    dedupe_staging(staging, root)
    after = staging.read()
    assert after.count() == distinct
    assert after.distinct().count() == distinct


def test_stored_matches_with_nulls_and_repeats(spark):
    from solvelog.operators.joins import stored_matches

    batch = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "key string")
    stored = spark.createDataFrame([("a",), ("a",), (None,), ("c",)], "key string")
    assert [r.key for r in stored_matches(batch, stored).collect()] == ["a"]


def test_interrupted_import_leaves_no_table(spark, odd_dir):
    """An import that fails half way is repeated in full."""
    table = StagingTable(spark, f"{scratch()}/staging")
    rows = read_loaded(spark, odd_dir)
    broken = rows.withColumn("page_id", F.when(F.col("page_id") == rows.first().page_id, F.raise_error(F.lit("stop"))).otherwise(F.col("page_id")))
    with pytest.raises(Exception, match="stop"):
        table.ensure(seed=broken)
    assert not table.exists()
    assert table.ensure(seed=rows)
    assert table.read().count() == rows.count()


def test_second_load_into_a_lasting_table_adds_nothing(spark, odd_dir):
    home = f"{scratch()}/home"
    first = incremental_question_load(spark, odd_dir, home).count()
    files = stored_files(f"{home}/staging")
    assert first > 0 and sum(1 for name in files if "created_date=" in name)
    assert incremental_question_load(spark, odd_dir, home).count() == 0
    assert stored_files(f"{home}/staging") == files
    table = StagingTable(spark, f"{home}/staging")
    assert table.own().count() == first  # the earlier table isn't copied


def test_second_upsert_replaces_no_file(spark, odd_dir):
    staging, _, root = fresh_staging(spark, odd_dir)
    classified = classify_page_rows(spark.read.parquet(f"{odd_dir}/question_pages.parquet"))
    upsert_pages(spark, classified, staging, f"{root}/a")
    files = stored_files(staging.path)
    upsert_pages(spark, classified, staging, f"{root}/b")
    assert stored_files(staging.path) == files


def test_newest_day_from_listing(spark, odd_dir):
    staging, _, _ = fresh_staging(spark, odd_dir)
    expected = read_loaded(spark, odd_dir).agg(F.max("created_date")).first()[0]
    assert staging.newest_day() == expected
    empty = StagingTable(spark, f"{scratch()}/staging")
    empty.ensure()
    assert empty.newest_day() is None


def test_upsert_empties_a_day_whose_only_page_moved(spark):
    import datetime as dt

    from solvelog.schemas import STAGING_SCHEMA

    root = scratch()
    staging = StagingTable(spark, f"{root}/staging")
    rows = [
        ("p1", "Q", "Easy", dt.datetime(2024, 1, 1, 9), "site", "", "SQL", None, "Solved", "u1", dt.date(2024, 1, 1)),
        ("p2", "Q", "Easy", dt.datetime(2024, 1, 2, 9), "site", "", "SQL", None, "Solved", "u2", dt.date(2024, 1, 2)),
    ]
    staging.ensure(seed=spark.createDataFrame(rows, STAGING_SCHEMA))
    # A made-up newer version of p1 whose creation day differs from the stored one.
    newer = spark.createDataFrame(
        [("page", None, None, dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc), "2024-02-01T00:00:00.000Z", None, None,
          "p1", "Q2", "Easy", dt.datetime(2024, 1, 3, 9), "site", "", "SQL", None, "Solved", "u1", dt.date(2024, 1, 3))],
        "kind string, response_id bigint, position int, fetched_at timestamp, last_edited_time string, "
        "reject_reason string, raw_json string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STAGING_SCHEMA.fields),
    )
    upsert_pages(spark, newer, staging, f"{root}/u1")
    got = sorted((r.page_id, r.question_title, str(r.created_date)) for r in staging.read().collect())
    assert got == [("p1", "Q2", "2024-01-03"), ("p2", "Q", "2024-01-02")]
