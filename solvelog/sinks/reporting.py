"""The reporting tables, created in the session catalog over Parquet folders.

raw_data holds fact rows, max_date a one-row reporting start date (seeded with 2022-01-01),
companies_solved and ques_difficulty the running totals, daily_solved the per-day counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solvelog.constants import MAX_DATE_SEED

REPORTING_TABLES = {
    "raw_data": "question_title STRING, difficulty STRING, created_at TIMESTAMP_NTZ, platform STRING, "
    "company ARRAY<STRING>",
    "max_date": "created_at DATE",
    "companies_solved": "company STRING, question_solved BIGINT",
    "ques_difficulty": "difficulty STRING, question_solved BIGINT",
    "daily_solved": "created_at DATE, question_solved BIGINT",
}


def create_reporting(spark: SparkSession, database: str, location: str) -> None:
    """Create the database and the five tables if absent; seed max_date when it is empty."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, columns in REPORTING_TABLES.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet "
            f"LOCATION '{location.rstrip('/')}/{name}'"
        )
    if spark.table(f"`{database}`.max_date").isEmpty():
        spark.sql(f"INSERT INTO `{database}`.max_date VALUES (DATE '{MAX_DATE_SEED}')")


def drop_reporting(spark: SparkSession, database: str) -> None:
    """Drop the five reporting tables (their folders stay where the owner put them)."""
    for name in REPORTING_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")


REPORTING_COLUMNS = {
    "raw_data": ["question_title", "difficulty", "created_at", "platform", "company"],
    "max_date": ["created_at"],
    "companies_solved": ["company", "question_solved"],
    "ques_difficulty": ["difficulty", "question_solved"],
    "daily_solved": ["created_at", "question_solved"],
}


def write_reporting(database: str, name: str, rows: DataFrame) -> None:
    """Replace the content of one reporting table; `rows` must not read that same table."""
    rows.select(*REPORTING_COLUMNS[name]).write.mode("overwrite").insertInto(f"`{database}`.`{name}`")
