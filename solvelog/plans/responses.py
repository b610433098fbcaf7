"""Jobs over landed API response lines: decoding, call summaries and cursor-chain checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvelog.constants import MALFORMED_RESPONSE
from solvelog.session import workspace
from solvelog.sinks.rejects import RejectsTable, line_reject_id
from solvelog.sources.responses import decode_lines, response_pages
from solvelog.sources.tables import read_response_lines

# Shared SQL: landed lines with their JSON body checked and its results array extracted.
DECODED_LINES_CTE = """
decoded AS (
  SELECT *, COALESCE(json_type(doc) = 'OBJECT', false) AS parses_object,
    COALESCE(json_type(doc) = 'OBJECT' AND json_type(doc, '$.results') = 'ARRAY', false) AS has_results
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM api_responses) l)
"""


def undecodable_line_rejects(decoded: DataFrame) -> DataFrame:
    """Status-200 lines without a results array, as rejects with reason malformed_response."""
    bad = decoded.where((F.col("status_code") == 200) & ~F.col("has_results"))
    return bad.select(
        line_reject_id("response_id", None).alias("reject_id"),
        "response_id",
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("page_id"),
        F.lit(None).cast("string").alias("page_url"),
        "fetched_at",
        F.lit(MALFORMED_RESPONSE).alias("reject_reason"),
        F.col("body").alias("raw_json"),
    )


def decode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page carried by decodable lines (position is its 0-based index), repeats kept.

    Undecodable status-200 lines are recorded in the run's rejects table as malformed_response.
    """
    decoded = decode_lines(read_response_lines(spark, data_dir))
    RejectsTable(spark, f"{workspace(spark, 'decode_responses')}/rejects").add(undecodable_line_rejects(decoded))
    pages = response_pages(decoded, "response_id", "has_more", "next_cursor")
    return pages.select(
        "response_id",
        "position",
        F.col("id").alias("page_id"),
        "created_time",
        "has_more",
        "next_cursor",
    )


DECODE_RESPONSES_SQL = f"""WITH {DECODED_LINES_CTE},
g AS (SELECT response_id, CASE WHEN has_results THEN doc END AS doc FROM decoded),
e AS (SELECT response_id, json_extract(doc, '$.results[*]') AS items,
        CAST(json_extract(doc, '$.has_more') AS BOOLEAN) AS has_more,
        json_extract_string(doc, '$.next_cursor') AS next_cursor
      FROM g WHERE doc IS NOT NULL),
u AS (SELECT response_id, has_more, next_cursor, unnest(items) AS item,
        unnest(generate_series(0, len(items) - 1)) AS position FROM e)
SELECT response_id, CAST(position AS INTEGER) AS position, json_extract_string(item, '$.id') AS page_id,
  json_extract_string(item, '$.created_time') AS created_time, has_more, next_cursor FROM u"""


def response_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (database, status): calls, bodies that are not JSON objects, and pages carried."""
    decoded = decode_lines(read_response_lines(spark, data_dir))
    return decoded.groupBy("database_id", "status_code").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(~F.col("parses_object")).alias("undecodable"),
        F.coalesce(F.sum(F.when(F.col("has_results"), F.size("results"))), F.lit(0)).cast("bigint").alias("pages"),
    )


RESPONSE_STATUS_SUMMARY_SQL = f"""WITH {DECODED_LINES_CTE}
SELECT database_id, status_code, COUNT(*) AS responses,
  COUNT(*) FILTER (WHERE NOT parses_object) AS undecodable,
  CAST(COALESCE(SUM(json_array_length(CASE WHEN has_results THEN doc END, '$.results')), 0) AS BIGINT) AS pages
FROM decoded GROUP BY 1, 2"""


def cursor_chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful lines that promise a next page (has_more, next_cursor) whose request never
    landed: no line of the same database was sent with that cursor."""
    lines = read_response_lines(spark, data_dir)
    decoded = decode_lines(lines)
    promising = decoded.where(
        (F.col("status_code") == 200)
        & F.col("parses_object")
        & F.col("has_more")
        & F.col("next_cursor").isNotNull()
    ).select("response_id", "database_id", "next_cursor", "fetched_at")
    requested = lines.select(
        F.col("database_id").alias("r_db"), F.col("start_cursor").alias("r_cursor")
    ).where(F.col("r_cursor").isNotNull())
    cond = (promising["database_id"] == requested["r_db"]) & (promising["next_cursor"] == requested["r_cursor"])
    return promising.join(requested, cond, "left_anti")


CURSOR_CHAIN_GAPS_SQL = f"""WITH {DECODED_LINES_CTE},
v AS (SELECT response_id, database_id, fetched_at, CASE WHEN parses_object THEN doc END AS doc
      FROM decoded WHERE status_code = 200),
p AS (SELECT response_id, database_id, json_extract_string(doc, '$.next_cursor') AS next_cursor, fetched_at
      FROM v WHERE doc IS NOT NULL AND CAST(json_extract(doc, '$.has_more') AS BOOLEAN))
SELECT response_id, database_id, next_cursor, fetched_at FROM p
WHERE next_cursor IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM api_responses a WHERE a.database_id = p.database_id AND a.start_cursor = p.next_cursor)"""


# Jobs of this module that run as (spark, data_dir) -> DataFrame.
JOBS = (
    "decode_responses",
    "cursor_chain_gaps",
    "response_status_summary",
)
