"""Jobs over fetched tracker pages: flattening, validation, and page-history reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solvelog.functions.dates import utc_date
from solvelog.functions.pages import is_valid, join_tags, page_key, property_value, reject_reason, tag_names
from solvelog.operators.flatten import flatten_pages
from solvelog.plans.loads import STORED_FLAT_CTE
from solvelog.schemas import STAGING_COLUMNS
from solvelog.session import workspace
from solvelog.sources.tables import read_loaded, read_pages

# The page rules in SQL over question_pages: one flat staging row per page row, with its
# reject reason (null when the page is loadable).
FLAT_PAGES_CTE = r"""
flat AS (
  SELECT *, COALESCE(
      CASE WHEN question_title IS NULL THEN 'question_title' END,
      CASE WHEN difficulty IS NULL THEN 'difficulty' END,
      CASE WHEN created_at IS NULL THEN 'created_at' END,
      CASE WHEN platform IS NULL THEN 'platform' END,
      CASE WHEN question_type IS NULL THEN 'question_type' END,
      CASE WHEN question_status IS NULL THEN 'question_status' END,
      CASE WHEN page_url IS NULL THEN 'page_url' END) AS reject_reason
  FROM (
    SELECT id, COALESCE(id, '') AS page_id,
      properties.Questions.title[1].text.content AS question_title,
      properties.Difficulty.select.name AS difficulty,
      CASE WHEN regexp_full_match(created_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z')
           THEN TRY_CAST(left(created_time, -1) AS TIMESTAMP) END AS created_at,
      properties.Platform.select.name AS platform,
      COALESCE(array_to_string(list_filter(list_transform(properties.Company.multi_select, lambda t: t.name),
               lambda t: t IS NOT NULL), ' | '), '') AS company,
      properties.question_type.select.name AS question_type,
      properties.question_link.url AS question_link,
      properties.Status.status.name AS question_status,
      url AS page_url, last_edited_time, fetched_at, parent.database_id AS database_id
    FROM question_pages) p)
"""

STAGING_SELECT_COLUMNS = (
    "page_id, question_title, difficulty, created_at, platform, company, question_type, "
    "question_link, question_status, page_url, CAST(created_at AS DATE) AS created_date"
)


def flat_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched page row flattened, with id, last_edited_time, fetched_at, database_id kept."""
    pages = read_pages(spark, data_dir).select(
        "id", "created_time", "last_edited_time", "parent", "properties", "url", "fetched_at"
    )
    return flatten_pages(
        pages, "id", "last_edited_time", "fetched_at", F.col("parent.database_id").alias("database_id")
    )


def flatten_question_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadable pages as staging rows, one per page row, repeats kept."""
    return flat_pages(spark, data_dir).where(is_valid()).select(*STAGING_COLUMNS)


FLATTEN_QUESTION_PAGES_SQL = f"WITH {FLAT_PAGES_CTE} SELECT {STAGING_SELECT_COLUMNS} FROM flat WHERE reject_reason IS NULL"


def validate_question_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page rows that cannot be loaded, with the first missing required column as the reason.

    The rejected rows are written to the run's rejects table and returned from there.
    """
    rejects = (
        flat_pages(spark, data_dir)
        .where(~is_valid())
        .select("page_id", "page_url", "fetched_at", reject_reason().alias("reject_reason"))
    )
    path = f"{workspace(spark, 'validate_question_pages')}/rejects"
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


VALIDATE_QUESTION_PAGES_SQL = f"WITH {FLAT_PAGES_CTE} SELECT page_id, page_url, fetched_at, reject_reason FROM flat WHERE reject_reason IS NOT NULL"


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected page rows per reason, and the distinct non-null page ids among them."""
    bad = flat_pages(spark, data_dir).where(~is_valid()).withColumn("reject_reason", reject_reason())
    return bad.groupBy("reject_reason").agg(
        F.count(F.lit(1)).alias("rejected_rows"), F.countDistinct("id").alias("distinct_pages")
    )


REJECTS_BY_REASON_SQL = f"""WITH {FLAT_PAGES_CTE}
SELECT reject_reason, COUNT(*) AS rejected_rows, COUNT(DISTINCT id) AS distinct_pages
FROM flat WHERE reject_reason IS NOT NULL GROUP BY 1"""


def database_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracker database: rows fetched, distinct pages, rejected rows, first and last fetch."""
    flat = flat_pages(spark, data_dir)
    return flat.groupBy("database_id").agg(
        F.count(F.lit(1)).alias("fetched_rows"),
        F.countDistinct("id").alias("pages"),
        F.count_if(~is_valid()).alias("rejected_rows"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


DATABASE_ACTIVITY_SQL = f"""WITH {FLAT_PAGES_CTE}
SELECT database_id, COUNT(*) AS fetched_rows, COUNT(DISTINCT id) AS pages,
  COUNT(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected_rows,
  MIN(fetched_at) AS first_fetched_at, MAX(fetched_at) AS last_fetched_at
FROM flat GROUP BY 1"""


def duplicate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page ids fetched in two or more rows, with copies, distinct versions and fetch range."""
    pages = read_pages(spark, data_dir).where(F.col("id").isNotNull())
    agg = pages.groupBy(F.col("id").alias("page_id")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("last_edited_time").alias("versions"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return agg.where(F.col("copies") >= 2)


DUPLICATE_PAGES_SQL = """
SELECT id AS page_id, COUNT(*) AS copies, COUNT(DISTINCT last_edited_time) AS versions,
  MIN(fetched_at) AS first_fetched_at, MAX(fetched_at) AS last_fetched_at
FROM question_pages WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) >= 2
"""


def latest_page_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest copy of every page id (greatest last_edited_time, then fetched_at), with its
    status, joined tags and the number of rows the id has."""
    pages = read_pages(spark, data_dir).where(F.col("id").isNotNull()).select(
        F.col("id").alias("page_id"),
        "last_edited_time",
        "fetched_at",
        property_value("properties", "Status", "status").alias("question_status"),
        join_tags(tag_names("properties")).alias("company"),
    )
    payload = F.struct("last_edited_time", "fetched_at", "question_status", "company")
    order = F.struct("last_edited_time", "fetched_at")
    agg = pages.groupBy("page_id").agg(
        F.max_by(payload, order).alias("w"), F.count(F.lit(1)).alias("versions")
    )
    return agg.select(
        "page_id", "w.last_edited_time", "w.fetched_at", "w.question_status", "w.company", "versions"
    )


LATEST_PAGE_VERSIONS_SQL = r"""
WITH p AS (
  SELECT id AS page_id, last_edited_time, fetched_at, properties.Status.status.name AS question_status,
    COALESCE(array_to_string(list_filter(list_transform(properties.Company.multi_select, lambda t: t.name),
             lambda t: t IS NOT NULL), ' | '), '') AS company
  FROM question_pages WHERE id IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY page_id ORDER BY last_edited_time DESC, fetched_at DESC) AS rn,
        COUNT(*) OVER (PARTITION BY page_id) AS versions FROM p)
SELECT page_id, last_edited_time, fetched_at, question_status, company, versions FROM r WHERE rn = 1
"""


def status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits that changed a page's status between consecutive versions (by last_edited_time).

    Rows are first reduced to one per (id, version) with a map-side combined max_by, so the
    window over an id's versions holds one row per version, not per fetched copy.
    """
    pages = read_pages(spark, data_dir).where(F.col("id").isNotNull())
    versions = pages.groupBy(F.col("id").alias("page_id"), "last_edited_time").agg(
        F.max_by(property_value("properties", "Status", "status"), F.col("fetched_at")).alias("status")
    )
    w = Window.partitionBy("page_id").orderBy("last_edited_time")
    stepped = versions.withColumn("from_status", F.lag("status").over(w)).withColumn(
        "n", F.row_number().over(w)
    )
    return stepped.where((F.col("n") > 1) & ~F.col("from_status").eqNullSafe(F.col("status"))).select(
        "page_id",
        "from_status",
        F.col("status").alias("to_status"),
        F.col("last_edited_time").alias("changed_at"),
    )


STATUS_CHANGES_SQL = """
WITH v AS (
  SELECT id AS page_id, last_edited_time, arg_max(properties.Status.status.name, fetched_at) AS status
  FROM question_pages WHERE id IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, LAG(status) OVER (PARTITION BY page_id ORDER BY last_edited_time) AS from_status,
        ROW_NUMBER() OVER (PARTITION BY page_id ORDER BY last_edited_time) AS n FROM v)
SELECT page_id, from_status, status AS to_status, last_edited_time AS changed_at
FROM s WHERE n > 1 AND from_status IS DISTINCT FROM status
"""


def late_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadable pages created before the newest loaded day that staging does not hold: the pages
    a load bounded by the high-water mark never asks for."""
    loaded = read_loaded(spark, data_dir)
    newest_day = loaded.select(F.max("created_date")).scalar()
    flat = flat_pages(spark, data_dir).where(is_valid())
    early = flat.where(F.to_date("created_at") < newest_day).withColumn("key", page_key())
    loaded_keys = loaded.select(page_key().alias("key")).where(F.col("key").isNotNull())
    missing = early.join(loaded_keys, "key", "left_anti")
    per_key = missing.groupBy("key").agg(
        F.min_by(F.struct("page_id", "page_url", "created_at"), F.col("fetched_at")).alias("first"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    return per_key.select(
        "first.page_id",
        "first.page_url",
        "first.created_at",
        "first_fetched_at",
        F.datediff(utc_date("first_fetched_at"), F.to_date("first.created_at")).cast("int").alias("lateness_days"),
    )


LATE_PAGES_SQL = f"""WITH {FLAT_PAGES_CTE},
k AS (SELECT *, CASE WHEN page_id = '' THEN page_url ELSE page_id END AS key FROM flat
      WHERE reject_reason IS NULL
        AND CAST(created_at AS DATE) < (SELECT MAX(created_date) FROM loaded_questions)),
lk AS (SELECT DISTINCT CASE WHEN page_id = '' THEN page_url ELSE page_id END AS key FROM loaded_questions),
m AS (SELECT * FROM k WHERE key NOT IN (SELECT key FROM lk WHERE key IS NOT NULL))
SELECT arg_min(page_id, fetched_at) AS page_id, arg_min(page_url, fetched_at) AS page_url,
  arg_min(created_at, fetched_at) AS created_at, MIN(fetched_at) AS first_fetched_at,
  CAST(CAST(timezone('UTC', MIN(fetched_at)) AS DATE) - CAST(arg_min(created_at, fetched_at) AS DATE) AS INTEGER)
    AS lateness_days
FROM m GROUP BY key"""


def staging_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracker database: how far staging lags behind what was fetched.

    fetched_pages = distinct keys of its loadable fetched pages; loaded_pages = how many of them
    staging holds; pending_pages = the rest; newest_fetched_day and newest_loaded_day = the newest
    creation day among its fetched pages and among the staging rows of those keys; lag_days =
    the days between the two (null when nothing is loaded).
    """
    flat = flat_pages(spark, data_dir).where(is_valid())
    fetched = flat.groupBy("database_id", page_key().alias("key")).agg(F.max("created_date").alias("day"))
    stored = (
        read_loaded(spark, data_dir)
        .select(page_key().alias("key"), "created_date")
        .where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.max("created_date").alias("loaded_day"))
    )
    joined = fetched.join(stored, "key", "left")
    per_db = joined.groupBy("database_id").agg(
        F.count(F.lit(1)).alias("fetched_pages"),
        F.count("loaded_day").alias("loaded_pages"),
        F.max("day").alias("newest_fetched_day"),
        F.max("loaded_day").alias("newest_loaded_day"),
    )
    return per_db.select(
        "database_id",
        "fetched_pages",
        "loaded_pages",
        (F.col("fetched_pages") - F.col("loaded_pages")).alias("pending_pages"),
        "newest_fetched_day",
        "newest_loaded_day",
        F.datediff("newest_fetched_day", "newest_loaded_day").alias("lag_days"),
    )


# Jobs of this module that run as (spark, data_dir) -> DataFrame.
JOBS = (
    "staging_freshness",
    "flatten_question_pages",
    "validate_question_pages",
    "latest_page_versions",
    "rejects_by_reason",
    "duplicate_pages",
    "late_pages",
    "status_changes",
    "database_activity",
)


STAGING_FRESHNESS_SQL = f"""WITH {STORED_FLAT_CTE},
f AS (SELECT database_id, key, MAX(CAST(created_at AS DATE)) AS day FROM flat GROUP BY 1, 2),
s AS (SELECT CASE WHEN page_id = '' THEN page_url ELSE page_id END AS key, MAX(created_date) AS loaded_day
      FROM loaded_questions GROUP BY 1),
j AS (SELECT f.*, s.loaded_day FROM f LEFT JOIN s ON f.key = s.key)
SELECT database_id, COUNT(*) AS fetched_pages, COUNT(loaded_day) AS loaded_pages,
  COUNT(*) - COUNT(loaded_day) AS pending_pages, MAX(day) AS newest_fetched_day,
  MAX(loaded_day) AS newest_loaded_day, CAST(MAX(day) - MAX(loaded_day) AS INTEGER) AS lag_days
FROM j GROUP BY 1"""
