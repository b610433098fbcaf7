"""Running totals per company tag and per difficulty: refreshing them with the counts of new
facts (an additive upsert), reading them, and checking them against a fresh count."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvelog.constants import PLACEHOLDER_TAG, REPORT_CUTOFF
from solvelog.operators.filters import date_after, exclude_value
from solvelog.operators.rollups import count_by, count_by_tag, daily_counts
from solvelog.plans.staging import to_fact_rows
from solvelog.session import workspace
from solvelog.sinks.reporting import REPORTING_TABLES, create_reporting, write_reporting
from solvelog.sinks.totals import TotalsTable
from solvelog.sources.tables import read_facts, read_loaded, read_totals


def company_totals_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored company totals without null keys and the exact 'N/A' placeholder."""
    return exclude_value(read_totals(spark, data_dir, "company_totals", "company"), "company", PLACEHOLDER_TAG)


COMPANY_TOTALS_VIEW_SQL = "SELECT company, question_solved FROM company_totals WHERE company <> 'N/A'"


def refresh_totals(
    spark: SparkSession, data_dir: str, stored: str, key: str, delta: DataFrame, job: str
) -> DataFrame:
    """Seed a totals table from the stored totals, merge `delta` into it as the next snapshot
    (null keys never match), and return the new current totals."""
    table = TotalsTable(spark, f"{workspace(spark, job)}/{stored}", key)
    table.seed(read_totals(spark, data_dir, stored, key))
    table.apply(delta, (table.current_version() or 0) + 1, null_safe=False)
    return table.read()


def company_totals_refresh(spark: SparkSession, data_dir: str, cutoff: str = REPORT_CUTOFF) -> DataFrame:
    """Company totals after adding the tag counts of facts past the cutoff."""
    delta = count_by_tag(date_after(read_facts(spark, data_dir), cutoff), "company")
    return refresh_totals(spark, data_dir, "company_totals", "company", delta, "company_totals_refresh")


_MERGE_SQL = """
WITH delta AS ({delta}),
t AS (SELECT {key} AS k, question_solved AS v, 1 AS in_t FROM {target}),
d AS (SELECT {key} AS k, question_solved AS v, 1 AS in_d FROM delta)
SELECT CASE WHEN in_t = 1 THEN t.k ELSE d.k END AS {key},
  CASE WHEN in_t = 1 AND in_d = 1 THEN t.v + d.v WHEN in_t = 1 THEN t.v ELSE d.v END AS question_solved
FROM t FULL JOIN d ON t.k = d.k
"""

COMPANY_TOTALS_REFRESH_SQL = _MERGE_SQL.format(
    key="company",
    target="company_totals",
    delta="SELECT company, COUNT(company) AS question_solved FROM (SELECT unnest(company) AS company "
    "FROM question_facts WHERE CAST(created_at AS DATE) > DATE '2021-01-01') x GROUP BY 1",
)


def difficulty_totals_refresh(spark: SparkSession, data_dir: str, cutoff: str = REPORT_CUTOFF) -> DataFrame:
    """Difficulty totals after adding the per-difficulty counts of facts past the cutoff."""
    delta = count_by(date_after(read_facts(spark, data_dir), cutoff), "difficulty")
    return refresh_totals(spark, data_dir, "difficulty_totals", "difficulty", delta, "difficulty_totals_refresh")


DIFFICULTY_TOTALS_REFRESH_SQL = _MERGE_SQL.format(
    key="difficulty",
    target="difficulty_totals",
    delta="SELECT difficulty, COUNT(difficulty) AS question_solved FROM question_facts "
    "WHERE CAST(created_at AS DATE) > DATE '2021-01-01' GROUP BY 1",
)


def staging_company_totals(spark: SparkSession, data_dir: str, cutoff: str = REPORT_CUTOFF) -> DataFrame:
    """Company totals after adding the tag counts of facts rebuilt from staging."""
    facts = to_fact_rows(read_loaded(spark, data_dir))
    delta = count_by_tag(date_after(facts, cutoff), "company")
    return refresh_totals(spark, data_dir, "company_totals", "company", delta, "staging_company_totals")


STAGING_COMPANY_TOTALS_SQL = _MERGE_SQL.format(
    key="company",
    target="company_totals",
    delta="SELECT company, COUNT(company) AS question_solved FROM (SELECT unnest(CASE WHEN company = '' "
    "THEN []::VARCHAR[] ELSE string_split(company, ' | ') END) AS company FROM loaded_questions "
    "WHERE CAST(created_at AS DATE) > DATE '2021-01-01') x GROUP BY 1",
)


def totals_drift_report(spark: SparkSession, data_dir: str, cutoff: str = REPORT_CUTOFF) -> DataFrame:
    """Stored company totals against a fresh count: rows whose difference is not 0.

    A key missing from the stored totals (or stored as null) has a null difference and is
    reported, since exposing missing keys is the point of the report.
    """
    recounted = (
        count_by_tag(date_after(read_facts(spark, data_dir), cutoff), "company", out="recounted")
        .where(F.col("company").isNotNull())
    )
    stored = (
        read_totals(spark, data_dir, "company_totals", "company")
        .where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.sum("question_solved").cast("bigint").alias("stored"))
    )
    joined = stored.join(recounted, "company", "full")
    out = joined.select(
        "company",
        "stored",
        F.coalesce(F.col("recounted"), F.lit(0)).cast("bigint").alias("recounted"),
    ).withColumn("difference", F.col("stored") - F.col("recounted"))
    return out.where(F.coalesce(F.col("difference") != F.lit(0), F.lit(True)))


TOTALS_DRIFT_REPORT_SQL = """
WITH r AS (SELECT company, COUNT(*) AS recounted FROM (SELECT unnest(company) AS company FROM question_facts
           WHERE CAST(created_at AS DATE) > DATE '2021-01-01') x WHERE company IS NOT NULL GROUP BY 1),
s AS (SELECT company, SUM(question_solved) AS stored FROM company_totals WHERE company IS NOT NULL GROUP BY 1),
j AS (SELECT COALESCE(s.company, r.company) AS company, s.stored, COALESCE(r.recounted, 0) AS recounted
      FROM s FULL JOIN r ON s.company = r.company)
SELECT company, CAST(stored AS BIGINT) AS stored, recounted, CAST(stored - recounted AS BIGINT) AS difference
FROM j WHERE stored IS NULL OR stored <> recounted
"""


def publish_reporting_tables(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Create the reporting tables in a catalog database (by default a new one) and fill them: raw_data from the
    facts, daily_solved from the daily counts, the two running totals from the stored totals,
    and max_date with its seed. Returns each table's row count as read back from the catalog."""
    root = workspace(spark, "publish_reporting_tables")
    database = database or "solvelog_" + root.rsplit("/", 1)[-1][:12]
    create_reporting(spark, database, root)
    write_reporting(database, "raw_data", read_facts(spark, data_dir))
    write_reporting(
        database,
        "daily_solved",
        daily_counts(read_facts(spark, data_dir), day="created_at", out="question_solved"),
    )
    write_reporting(database, "companies_solved", read_totals(spark, data_dir, "company_totals", "company"))
    write_reporting(database, "ques_difficulty", read_totals(spark, data_dir, "difficulty_totals", "difficulty"))
    counts = [
        spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in REPORTING_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


PUBLISH_REPORTING_TABLES_SQL = """
SELECT 'raw_data' AS table_name, COUNT(*) AS row_count FROM question_facts
UNION ALL SELECT 'max_date', 1
UNION ALL SELECT 'companies_solved', COUNT(*) FROM company_totals
UNION ALL SELECT 'ques_difficulty', COUNT(*) FROM difficulty_totals
UNION ALL SELECT 'daily_solved', COUNT(*) FROM (SELECT DISTINCT CAST(created_at AS DATE) FROM question_facts) d
"""


# Jobs of this module that run as (spark, data_dir) -> DataFrame.
JOBS = (
    "company_totals_refresh",
    "difficulty_totals_refresh",
    "staging_company_totals",
    "company_totals_view",
    "totals_drift_report",
    "publish_reporting_tables",
)
