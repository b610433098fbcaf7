"""Readers for the stored tables. Each reader selects only the columns the data model defines,
so a scan reads exactly those columns and filters above it reach the Parquet reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solvelog.schemas import FACT_SCHEMA, RESPONSE_LINE_SCHEMA, STAGING_SCHEMA, totals_schema


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Every row and column of a stored table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_with(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """A stored table read with a fixed schema (columns matched by name, never inferred)."""
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reporting fact table (question_title, difficulty, created_at, platform, company array)."""
    return read_with(spark, data_dir, "question_facts", FACT_SCHEMA)


def read_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table as exported: one row per loaded page version, with created_date."""
    return read_with(spark, data_dir, "loaded_questions", STAGING_SCHEMA)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracker pages as the API returned them, with the time they were fetched."""
    return read_table(spark, data_dir, "question_pages")


def read_response_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed API response lines, one per call."""
    return read_with(spark, data_dir, "api_responses", RESPONSE_LINE_SCHEMA)


def read_totals(spark: SparkSession, data_dir: str, name: str, key: str) -> DataFrame:
    """A stored running-totals table (key, question_solved)."""
    return read_with(spark, data_dir, name, totals_schema(key))
