"""The reporting tables in the session catalog: create, seed, fill, read back, drop."""

from solvelog.sinks.reporting import REPORTING_TABLES, create_reporting, drop_reporting
from tests.helpers import scratch


def test_create_seed_and_drop(spark):
    root = scratch()
    create_reporting(spark, "reporting_case", root)
    create_reporting(spark, "reporting_case", root)
    seeded = spark.table("reporting_case.max_date").collect()
    assert [str(r.created_at) for r in seeded] == ["2022-01-01"]
    names = {t.name for t in spark.catalog.listTables("reporting_case")}
    assert names == set(REPORTING_TABLES)
    assert spark.table("reporting_case.raw_data").schema.simpleString() == (
        "struct<question_title:string,difficulty:string,created_at:timestamp_ntz,platform:string,"
        "company:array<string>>"
    )
    drop_reporting(spark, "reporting_case")
    assert spark.catalog.listTables("reporting_case") == []


def test_staging_registered_in_catalog(spark, odd_dir):
    from solvelog.sinks.staging import StagingTable
    from solvelog.sources.tables import read_loaded

    table = StagingTable(spark, f"{scratch()}/staging")
    table.ensure(seed=read_loaded(spark, odd_dir))
    name = table.register("staging_case", "stg_questions")
    assert spark.table(name).count() == table.read().count()
    pruned = spark.sql(f"SELECT * FROM {name} WHERE created_date = DATE '2024-03-05'")
    assert "PartitionFilters: [isnotnull(created_date" in pruned._jdf.queryExecution().executedPlan().toString()
    spark.sql("DROP TABLE staging_case.stg_questions")
