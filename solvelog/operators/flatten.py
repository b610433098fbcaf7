"""Flattening of nested tracker pages into staging rows, and page validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvelog.functions import pages as P
from solvelog.schemas import STAGING_COLUMNS


def flatten_pages(pages: DataFrame, *keep: str) -> DataFrame:
    """One staging row per page row (id, created_time, properties, url), with `keep` columns first.

    page_id is '' for a missing id; company joins the non-null tag names with ' | ' ('' when none);
    created_at is the strictly parsed creation time or null; text is copied exactly.
    """
    props = F.col("properties")
    created = P.parse_created("created_time")
    return pages.select(
        *keep,
        P.id_or_empty("id").alias("page_id"),
        P.first_title(props).alias("question_title"),
        P.property_value(props, "Difficulty").alias("difficulty"),
        created.alias("created_at"),
        P.property_value(props, "Platform").alias("platform"),
        P.join_tags(P.tag_names(props)).alias("company"),
        P.property_value(props, "question_type").alias("question_type"),
        P.property_value(props, "question_link", "url").alias("question_link"),
        P.property_value(props, "Status", "status").alias("question_status"),
        F.col("url").alias("page_url"),
        F.to_date(created).alias("created_date"),
    )


def with_reject_reason(flat: DataFrame) -> DataFrame:
    """Adds reject_reason: the first null required column, or null for a loadable row."""
    return flat.withColumn("reject_reason", P.reject_reason())


def split_rejects(flat: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid staging rows, rejected rows with reject_reason). Together they cover every input row."""
    classified = with_reject_reason(flat)
    good = classified.where(F.col("reject_reason").isNull()).drop("reject_reason")
    bad = classified.where(F.col("reject_reason").isNotNull())
    return good, bad
