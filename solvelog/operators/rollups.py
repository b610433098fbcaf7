"""Counting operators. Every aggregate here is a partial (map-side) plus final hash aggregate, so a
hot key (one tag or one day holding a large share of rows) is pre-aggregated in each task before
the shuffle and never lands whole in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvelog.functions.dates import day_of


def count_by(df: DataFrame, key: str, out: str = "question_solved") -> DataFrame:
    """(key, count of non-null key). A null key forms one row with count 0, like COUNT(key)."""
    return df.groupBy(key).agg(F.count(F.col(key)).alias(out))


def explode_tags(df: DataFrame, col: str = "company", *keep: str) -> DataFrame:
    """One row per array element; empty or null arrays give none, a null element gives one."""
    return df.select(*keep, F.explode(F.col(col)).alias(col))


def count_by_tag(df: DataFrame, col: str = "company", out: str = "question_solved") -> DataFrame:
    """(tag, occurrences): every element counts, repeats included; null elements give (null, 0)."""
    return count_by(explode_tags(df, col), col, out)


def daily_counts(df: DataFrame, ts: str = "created_at", day: str = "date", out: str = "daily_solved") -> DataFrame:
    """(day, rows on it) over all rows; null timestamps form (null, 0)."""
    d = day_of(ts)
    return df.select(d.alias(day)).groupBy(day).agg(F.count(F.col(day)).alias(out))
