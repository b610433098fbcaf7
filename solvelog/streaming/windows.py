"""Per-day counts of distinct valid pages, maintained from the page stream.

Windows are one calendar day of created_at. The stream keeps one state entry per distinct
(day, page key) in Spark's state store (streaming deduplication) and a count per day; no
watermark is set, so a page arriving late for an old day is still counted. The per-day result
(one row per calendar day) is written as a snapshot after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from solvelog.functions.pages import page_key
from solvelog.plans.loads import STORED_FLAT_CTE, classify_page_rows
from solvelog.session import workspace
from solvelog.sinks.snapshots import SnapshotTable
from solvelog.streaming.common import run_batches, stream_table

DAILY_PAGES_SCHEMA = T.StructType(
    [T.StructField("window_start", T.TimestampNTZType()), T.StructField("pages", T.LongType())]
)


def daily_distinct_pages(pages: DataFrame) -> DataFrame:
    """Streaming plan: (window_start, distinct valid page keys) per creation day."""
    classified = classify_page_rows(pages).where((F.col("kind") == "page") & F.col("reject_reason").isNull())
    keyed = classified.select(F.window("created_at", "1 day").start.alias("window_start"), page_key().alias("key"))
    return keyed.dropDuplicates(["window_start", "key"]).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("pages")
    )


def start_daily_pages(
    pages: DataFrame, result: SnapshotTable, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    def process(batch: DataFrame, batch_id: int) -> None:
        result.write(batch, batch_id)

    return run_batches(daily_distinct_pages(pages), process, checkpoint, "complete", available_now)


def stream_daily_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid pages per creation day after the whole page stream."""
    root = workspace(spark, "stream_daily_page_counts")
    result = SnapshotTable(spark, f"{root}/daily_pages", DAILY_PAGES_SCHEMA)
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/question_pages.parquet").schema
    pages = stream_table(spark, data_dir, "question_pages", schema)
    start_daily_pages(pages, result, f"{root}/checkpoint").awaitTermination()
    return result.read()


STREAM_DAILY_PAGE_COUNTS_SQL = f"""WITH {STORED_FLAT_CTE}
SELECT CAST(CAST(created_at AS DATE) AS TIMESTAMP) AS window_start, COUNT(DISTINCT key) AS pages
FROM flat GROUP BY 1"""


# Jobs of this module that run as (spark, data_dir) -> DataFrame.
JOBS = (
    "stream_daily_page_counts",
)
