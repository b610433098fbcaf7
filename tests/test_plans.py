"""Plan properties: partition pruning, pushed filters, pruned columns, no Python in plans,
and results that do not depend on the session time zone."""

from solvelog.operators.filters import day_range
from solvelog.plans import facts, pages, staging
from solvelog.sinks.staging import StagingTable
from solvelog.sources.tables import read_loaded
from tests.helpers import scratch


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_range_prunes_partitions(spark, odd_dir):
    table = StagingTable(spark, f"{scratch()}/staging")
    table.ensure(seed=read_loaded(spark, odd_dir))
    df = day_range(table.read(), "2024-03-01", "2024-03-31")
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(created_date" in text
    rows = df.collect()
    assert rows and all(str(r.created_date).startswith("2024-03-") for r in rows)
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    days_in_range = table.read().where("created_date between '2024-03-01' and '2024-03-31'").select(
        "created_date").distinct().count()
    assert scan.metrics().apply("numPartitions").value() == days_in_range


def test_cutoff_is_pushed_to_the_scan(spark, odd_dir):
    text = plan_text(facts.company_counts(spark, odd_dir))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at," in text


def test_counts_read_only_needed_columns(spark, odd_dir):
    text = plan_text(facts.difficulty_counts(spark, odd_dir))
    assert "ReadSchema: struct<difficulty:string,created_at:timestamp_ntz>" in text


def test_no_python_evaluation_in_plans(spark, odd_dir):
    for df in [
        facts.activity_rollup(spark, odd_dir),
        facts.company_pairs(spark, odd_dir),
        pages.flatten_question_pages(spark, odd_dir),
        staging.facts_from_staging(spark, odd_dir),
    ]:
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_results_do_not_depend_on_session_zone(spark, odd_dir):
    jobs = [facts.daily_solved_report, facts.weekday_hour_profile, facts.created_after_filter, pages.late_pages]
    utc = [sorted(map(repr, job(spark, odd_dir).collect())) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = [sorted(map(repr, job(spark, odd_dir).collect())) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
