"""Keeping the reporting tables up to date with new facts, each fact counted once.

The company and difficulty totals, the daily counts and the date up to which facts are counted move on
together: a refresh writes all four as one snapshot (see sinks.snapshots), or nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solvelog.constants import MAX_DATE_SEED
from solvelog.functions.dates import date_lit, day_of
from solvelog.operators.merge import merge_add
from solvelog.operators.rollups import count_by, count_by_tag, daily_counts
from solvelog.session import workspace
from solvelog.sinks.reporting import create_reporting, write_reporting
from solvelog.sinks.snapshots import SnapshotTable
from solvelog.sources.tables import read_facts, read_totals

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("question_solved", T.LongType()),
    ]
)
#: The totals tables, with their key.
TOTALS = {"companies_solved": "company", "ques_difficulty": "difficulty"}


class ReportTables(SnapshotTable):
    """The reporting tables. A snapshot holds the totals and the last refreshed date as they are after it,
    and the daily counts that it adds."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, REPORT_SCHEMA, ("table_name",))

    def seed(self, companies: DataFrame, difficulties: DataFrame, last: str = MAX_DATE_SEED) -> None:
        """The tables before the first refresh, unless they exist."""
        if self.latest() is None:
            start = self.spark.range(1).select(date_lit(last).alias("date"))
            tables = {"companies_solved": companies, "ques_difficulty": difficulties, "max_date": start}
            self.write(_together(tables), 0)

    def table(self, name: str) -> DataFrame:
        """One reporting table under its own column names."""
        rows = (self.read_all() if name == "daily_solved" else self.read()).where(F.col("table_name") == name)
        if name in TOTALS:
            return rows.select(F.col("name").alias(TOTALS[name]), "question_solved")
        return rows.select(F.col("date").alias("created_at"), *(["question_solved"] if name == "daily_solved" else []))

    def everything(self) -> DataFrame:
        current = self.read().where("table_name != 'daily_solved'")
        return current.union(self.read_all().where("table_name = 'daily_solved'").drop("version"))

    def refresh(self, facts: DataFrame) -> bool:
        """Count the facts dated after the last refreshed date and before their newest date, which may not be
        complete. Returns whether there was a day to count."""
        last = self.table("max_date").first()[0]
        day = day_of("created_at")
        newest = facts.agg(F.max(day)).first()[0]
        if newest is None or newest - dt.timedelta(1) <= last:
            return False
        new = facts.where((day > F.lit(last)) & (day < F.lit(newest)))
        added = {"companies_solved": count_by_tag(new, "company"), "ques_difficulty": count_by(new, "difficulty")}
        tables = {name: merge_add(self.table(name), added[name], key) for name, key in TOTALS.items()}
        tables["daily_solved"] = daily_counts(new, day="date", out="question_solved")
        tables["max_date"] = self.spark.range(1).select(F.lit(newest - dt.timedelta(1)).alias("date"))
        return self.write(_together(tables), self.current_version() + 1)

    def publish(self, database: str, location: str) -> None:
        """Show the tables in the session catalog, as they are now."""
        create_reporting(self.spark, database, location)
        for name in (*TOTALS, "daily_solved", "max_date"):
            write_reporting(database, name, self.table(name))


def _together(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, rows in tables.items():
        rows = rows.withColumnRenamed(TOTALS.get(name, "name"), "name")
        columns = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in REPORT_SCHEMA.fields[1:]]
        parts.append(rows.select(F.lit(name).alias("table_name"), *columns))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def reporting_tables_refresh(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """All rows of the reporting tables after counting the facts since the last refresh.

    With a lasting `home` folder the next refresh goes on from this one, and a repeated one changes nothing."""
    tables = ReportTables(spark, f"{home or workspace(spark, 'reporting_tables_refresh')}/reports")
    tables.seed(
        read_totals(spark, data_dir, "company_totals", "company"),
        read_totals(spark, data_dir, "difficulty_totals", "difficulty"),
    )
    tables.refresh(read_facts(spark, data_dir))
    return tables.everything()


REPORTING_TABLES_REFRESH_SQL = """
WITH newest AS (SELECT MAX(CAST(created_at AS DATE)) AS n FROM question_facts),
new AS (SELECT *, CAST(created_at AS DATE) AS day FROM question_facts
        WHERE CAST(created_at AS DATE) > DATE '2022-01-01' AND CAST(created_at AS DATE) < (SELECT n FROM newest)),
c AS (SELECT name, COUNT(name) AS n FROM (SELECT unnest(company) AS name FROM new) x GROUP BY 1),
d AS (SELECT difficulty AS name, COUNT(difficulty) AS n FROM new GROUP BY 1)
SELECT 'companies_solved' AS table_name, company AS name, NULL::DATE AS date,
  CASE WHEN c.n IS NULL THEN question_solved ELSE question_solved + c.n END AS question_solved
FROM company_totals LEFT JOIN c ON c.name = company
UNION ALL SELECT 'companies_solved', name, NULL, n FROM c
  WHERE NOT EXISTS (SELECT 1 FROM company_totals t WHERE t.company = c.name)
UNION ALL SELECT 'ques_difficulty', difficulty, NULL,
  CASE WHEN d.n IS NULL THEN question_solved ELSE question_solved + d.n END
FROM difficulty_totals LEFT JOIN d ON d.name = difficulty
UNION ALL SELECT 'ques_difficulty', name, NULL, n FROM d
  WHERE NOT EXISTS (SELECT 1 FROM difficulty_totals t WHERE t.difficulty = d.name)
UNION ALL SELECT 'daily_solved', NULL, day, COUNT(*) FROM new GROUP BY day
UNION ALL SELECT 'max_date', NULL, GREATEST(DATE '2022-01-01', CAST(n - INTERVAL 1 DAY AS DATE)), NULL FROM newest
"""


# Jobs of this module that run as (spark, data_dir) -> DataFrame.
JOBS = (
    "reporting_tables_refresh",
)
