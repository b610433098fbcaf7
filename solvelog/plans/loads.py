"""Loading tracker pages into the staging table: incremental loads from landed API responses,
repairs from an explicit start date, and upserts of the newest page versions.

A load classifies every page once (decode, flatten, validate) and writes the classified rows to the
run's folder; the new rows, the rejects and the run summary are all derived from that copy, so
the JSON is parsed once however many outputs there are. Only the high-water mark and a few
counts ever reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvelog.constants import EMPTY_HIGH_WATER_MARK, MALFORMED_RESPONSE
from solvelog.functions.dates import wall_clock
from solvelog.functions.pages import page_key, reject_reason
from solvelog.operators.flatten import flatten_pages
from solvelog.operators.joins import stored_matches
from solvelog.operators.versions import latest_by_key
from solvelog.plans.staging import days_with_repeats, open_staging
from solvelog.schemas import STAGING_COLUMNS, STAGING_SCHEMA
from solvelog.session import workspace
from solvelog.sinks.rejects import REJECT_COLUMNS, RejectsTable, line_reject_id, row_reject_id
from solvelog.sinks.staging import StagingTable
from solvelog.sources.responses import decode_lines, page_columns
from solvelog.sources.tables import read_loaded, read_pages, read_response_lines

# What decides which of several copies of a page is the newest one.
NEWEST = ["last_edited_time", "fetched_at", "response_id", "position"]


def classify_lines(lines: DataFrame) -> DataFrame:
    """One row per landed line without pages ('line') or per page of a status-200 line ('page').

    Page rows carry the flattened staging columns, their reject reason, and their JSON text when
    rejected; a status-200 line without a results array gets reason malformed_response.
    """
    decoded = decode_lines(lines)
    page_lines = F.col("status_code") == 200
    # The body is kept only for malformed lines, before the explode: otherwise every page row of a
    # line would carry a copy of the whole body.
    lined = decoded.select(
        "response_id",
        "database_id",
        "fetched_at",
        (page_lines & F.col("has_results")).alias("_pages"),
        (page_lines & ~F.col("has_results")).alias("_malformed"),
        F.when(page_lines & ~F.col("has_results"), F.col("body")).alias("body"),
        F.when(page_lines, F.col("results")).alias("results"),
    )
    line_columns = ["response_id", "database_id", "fetched_at", "_pages", "_malformed", "body"]
    items = lined.select(*line_columns, F.posexplode_outer("results").alias("position", "page")).select(
        *line_columns,
        F.col("position").cast("int").alias("position"),
        "page",
        *page_columns(),
    )
    flat = flatten_pages(items, *line_columns, "position", "page", "last_edited_time")
    is_page = F.col("_pages") & F.col("position").isNotNull()
    reason = F.when(is_page, reject_reason()).when(F.col("_malformed"), F.lit(MALFORMED_RESPONSE))
    return flat.select(
        F.when(is_page, "page").otherwise("line").alias("kind"),
        "response_id",
        "database_id",
        "position",
        "fetched_at",
        "last_edited_time",
        reason.alias("reject_reason"),
        F.when(is_page & reason.isNotNull(), F.to_json("page"))
        .when(F.col("_malformed"), F.col("body"))
        .alias("raw_json"),
        *STAGING_COLUMNS,
    )


def classify_page_rows(pages: DataFrame) -> DataFrame:
    """The same classified shape for already-structured page rows (as fetched and stored)."""
    flat = flatten_pages(
        pages.withColumn(
            "_raw", F.to_json(F.struct("id", "created_time", "last_edited_time", "parent", "properties", "url"))
        ),
        "fetched_at",
        "last_edited_time",
        "parent",
        "_raw",
    )
    reason = reject_reason()
    return flat.select(
        F.lit("page").alias("kind"),
        F.lit(None).cast("bigint").alias("response_id"),
        F.col("parent.database_id").alias("database_id"),
        F.lit(None).cast("int").alias("position"),
        "fetched_at",
        "last_edited_time",
        reason.alias("reject_reason"),
        F.when(reason.isNotNull(), F.col("_raw")).alias("raw_json"),
        *STAGING_COLUMNS,
    )


def classified_rejects(classified: DataFrame) -> DataFrame:
    bad = classified.where(F.col("reject_reason").isNotNull())
    rid = F.when(F.col("response_id").isNotNull(), line_reject_id("response_id", "position")).otherwise(
        row_reject_id("raw_json", "fetched_at")
    )
    return bad.select(
        rid.alias("reject_id"),
        "response_id",
        "position",
        F.when(F.col("kind") == "page", F.col("page_id")).alias("page_id"),
        F.when(F.col("kind") == "page", F.col("page_url")).alias("page_url"),
        "fetched_at",
        "reject_reason",
        "raw_json",
    ).select(*REJECT_COLUMNS)


def newest_valid_by_key(valid: DataFrame) -> DataFrame:
    """One row per page key: the copy with the latest last_edited_time, then fetched_at, then the last landed."""
    return latest_by_key(valid.withColumn("key", page_key()), "key", NEWEST, STAGING_COLUMNS)


@dataclass
class LoadResult:
    written: DataFrame
    summary: DataFrame


def load_pages(
    spark: SparkSession,
    classified: DataFrame,
    staging: StagingTable,
    rejects: RejectsTable,
    run_dir: str,
    start: str | None = None,
) -> LoadResult:
    """Load classified pages created at or after the bound into staging, each page key once.

    The bound is `start` (a repair), else midnight of the newest loaded day (1990-01-01 for an
    empty table): re-reading that whole day is safe because keys already in staging are skipped.
    Rejects are recorded once each; an empty batch writes nothing.
    """
    classified.write.mode("errorifexists").parquet(f"{run_dir}/classified")
    classified = spark.read.parquet(f"{run_dir}/classified")

    stored = staging.read()
    if start is None:
        newest = staging.newest_day()
        start = newest.isoformat() if newest is not None else EMPTY_HIGH_WATER_MARK
    bound = wall_clock(start)

    pages = classified.where(F.col("kind") == "page")
    valid = pages.where(F.col("reject_reason").isNull())
    in_range = valid.where(F.col("created_at") >= bound).withColumn("key", page_key())
    stored_keys = stored.select(page_key().alias("key"))
    in_range.select("key").distinct().write.mode("errorifexists").parquet(f"{run_dir}/keys")
    stored_matches(spark.read.parquet(f"{run_dir}/keys"), stored_keys).write.mode("errorifexists").parquet(f"{run_dir}/already")
    already = spark.read.parquet(f"{run_dir}/already").withColumn("_stored", F.lit(True))

    winners = newest_valid_by_key(in_range.join(already, "key", "left_anti").drop("key"))
    winners.select(*STAGING_COLUMNS).write.mode("errorifexists").parquet(f"{run_dir}/batch")
    batch = spark.read.schema(STAGING_SCHEMA).parquet(f"{run_dir}/batch")

    # Lines without pages get keys of their own; as nulls they would all meet in one task of the join.
    own_key = F.coalesce(F.when(F.col("kind") == "page", page_key()), F.format_string("line %s", "response_id"))
    flags = classified.withColumn("key", own_key).join(already, "key", "left")
    is_page = F.col("kind") == "page"
    is_valid = is_page & F.col("reject_reason").isNull()
    after = F.col("created_at") >= bound
    written = batch.select(F.count(F.lit(1))).scalar()
    summary = flags.agg(
        F.count_if(F.col("position").isNull() | (F.col("position") == 0)).alias("lines"),
        F.count_if(F.col("reject_reason") == F.lit(MALFORMED_RESPONSE)).alias("undecodable"),
        F.count_if(is_page).alias("pages"),
        F.count_if(is_page & F.col("reject_reason").isNotNull()).alias("rejected"),
        F.count_if(is_valid & ~after).alias("before_bound"),
        F.count_if(is_valid & after & F.col("_stored").isNotNull()).alias("already_loaded"),
    ).withColumn("written", written).withColumn("wrote", F.col("written") > 0)
    summary.write.mode("errorifexists").parquet(f"{run_dir}/summary")

    rejects.add(classified_rejects(classified))
    if not batch.isEmpty():
        staging.append(batch)
    return LoadResult(batch, spark.read.parquet(f"{run_dir}/summary"))


def run_incremental_load(spark: SparkSession, data_dir: str, job: str, home: str | None = None) -> LoadResult:
    """Ensure the staging table exists, then load the pages of the landed response lines after its
    high-water mark."""
    staging, root = open_staging(spark, data_dir, job, home)
    rejects = RejectsTable(spark, f"{root}/rejects")
    classified = classify_lines(read_response_lines(spark, data_dir))
    return load_pages(spark, classified, staging, rejects, workspace(spark, f"{job}-run"))


def incremental_question_load(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """The rows one incremental load appends to staging: new page keys only, newest copy each. With a
    lasting `home` folder, the next run continues from this one."""
    return run_incremental_load(spark, data_dir, "incremental_question_load", home).written


def load_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row describing an incremental load: lines, undecodable lines, pages, rejected pages,
    pages before the bound, pages already loaded, rows written, and whether anything was."""
    return run_incremental_load(spark, data_dir, "load_run_summary").summary


def repair_load_from_date(
    spark: SparkSession, data_dir: str, start: str = "2024-09-01 00:00:00", home: str | None = None
) -> DataFrame:
    """Reload fetched pages from an explicit start into staging: days missed by earlier loads are
    filled, and page keys already loaded are not duplicated."""
    staging, root = open_staging(spark, data_dir, "repair_load_from_date", home)
    rejects = RejectsTable(spark, f"{root}/rejects")
    classified = classify_page_rows(read_pages(spark, data_dir))
    run_dir = workspace(spark, "repair_load_from_date-run")
    return load_pages(spark, classified, staging, rejects, run_dir, start=start).written


def stored_winners(spark: SparkSession, classified: DataFrame, run_dir: str) -> DataFrame:
    """The newest valid copy of each page key, written to the run's folder."""
    valid = classified.where((F.col("kind") == "page") & F.col("reject_reason").isNull())
    winners = newest_valid_by_key(valid).withColumn("key", page_key())
    winners.write.mode("errorifexists").parquet(f"{run_dir}/winners")
    return spark.read.parquet(f"{run_dir}/winners")


def upsert_pages(spark: SparkSession, classified: DataFrame, staging: StagingTable, run_dir: str) -> None:
    """Replace every staging row of a page key by the newest valid fetched copy of that key, and
    drop exact repeats of all other keys. Only day partitions whose content changes are rewritten;
    a second run finds every winner stored and rewrites none.

    The affected days (one value per calendar day, so bounded by the calendar) are brought to the
    driver and used as a static partition filter, so only those partitions are read.
    """
    winners = stored_winners(spark, classified, run_dir)
    stored = staging.read().withColumn("key", page_key())
    content = F.xxhash64(*STAGING_COLUMNS)
    old = stored.select("key", "created_date", content.alias("old"))
    new = winners.select("key", F.col("created_date").alias("new_date"), content.alias("new"))
    replaced = old.join(new, "key").where("old != new")
    missing = new.join(old.select("key", F.col("old").alias("new")), ["key", "new"], "left_anti")
    affected_days = (
        replaced.select("created_date")
        .union(missing.select("new_date"))
        .union(days_with_repeats(stored.drop("key")))
        .distinct()
    )
    days = [r[0] for r in affected_days.collect()]
    kept = stored.where(F.col("created_date").isin(days)).join(winners.select("key"), "key", "left_anti")
    placed = winners.where(F.col("created_date").isin(days)).select(*STAGING_COLUMNS)
    if days:
        staging.replace_partitions(kept.drop("key").dropDuplicates().unionByName(placed), run_dir, days=days)


def upsert_page_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table after upserting the newest valid version of each fetched page.

    The stored export can't be changed in place, so the new table is written once, with the upsert
    applied on the way; `upsert_pages` does the same to a table that exists."""
    run_dir = workspace(spark, "upsert_page_versions")
    winners = stored_winners(spark, classify_page_rows(read_pages(spark, data_dir)), run_dir)
    others = read_loaded(spark, data_dir).withColumn("key", page_key()).join(winners.select("key"), "key", "left_anti")
    staging = StagingTable(spark, f"{run_dir}/staging")
    staging.ensure(seed=others.select(*STAGING_COLUMNS).dropDuplicates().unionByName(winners.select(*STAGING_COLUMNS)))
    return staging.read()


# ---------------------------------------------------------------- the same results in SQL

# Pages of decodable status-200 lines, flattened by the page rules, with their reject reason.
LANDED_FLAT_CTE = r"""
lines AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM api_responses),
items AS (
  SELECT response_id, fetched_at, unnest(json_extract(doc, '$.results[*]')) AS item FROM lines
  WHERE status_code = 200 AND json_type(doc) = 'OBJECT' AND json_type(doc, '$.results') = 'ARRAY'),
fields AS (
  SELECT response_id, fetched_at,
    json_extract_string(item, '$.id') AS id,
    json_extract_string(item, '$.created_time') AS created_time,
    json_extract_string(item, '$.last_edited_time') AS last_edited_time,
    json_extract_string(item, '$.properties.Questions.title[0].text.content') AS question_title,
    json_extract_string(item, '$.properties.Difficulty.select.name') AS difficulty,
    json_extract_string(item, '$.properties.Platform.select.name') AS platform,
    json_extract_string(item, '$.properties.Company.multi_select[*].name') AS tags,
    json_extract_string(item, '$.properties.question_type.select.name') AS question_type,
    json_extract_string(item, '$.properties.question_link.url') AS question_link,
    json_extract_string(item, '$.properties.Status.status.name') AS question_status,
    json_extract_string(item, '$.url') AS page_url
  FROM items),
parsed AS (
  SELECT *, COALESCE(id, '') AS page_id,
    CASE WHEN regexp_full_match(created_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z')
         THEN TRY_CAST(left(created_time, -1) AS TIMESTAMP) END AS created_at,
    COALESCE(array_to_string(list_filter(tags, lambda t: t IS NOT NULL), ' | '), '') AS company
  FROM fields),
flat AS (
  SELECT *, CASE WHEN page_id = '' THEN page_url ELSE page_id END AS key,
    question_title IS NOT NULL AND difficulty IS NOT NULL AND created_at IS NOT NULL AND platform IS NOT NULL
      AND question_type IS NOT NULL AND question_status IS NOT NULL AND page_url IS NOT NULL AS valid,
    COALESCE(
      CASE WHEN question_title IS NULL THEN 'question_title' END,
      CASE WHEN difficulty IS NULL THEN 'difficulty' END,
      CASE WHEN created_at IS NULL THEN 'created_at' END,
      CASE WHEN platform IS NULL THEN 'platform' END,
      CASE WHEN question_type IS NULL THEN 'question_type' END,
      CASE WHEN question_status IS NULL THEN 'question_status' END,
      CASE WHEN page_url IS NULL THEN 'page_url' END) AS reject_reason
  FROM parsed),
loaded_keys AS (
  SELECT DISTINCT CASE WHEN page_id = '' THEN page_url ELSE page_id END AS key FROM loaded_questions),
bound AS (
  SELECT CAST(COALESCE(MAX(created_date), DATE '1990-01-01') AS TIMESTAMP) AS b FROM loaded_questions)
"""

STAGING_SELECT = (
    "page_id, question_title, difficulty, created_at, platform, company, question_type, "
    "question_link, question_status, page_url, CAST(created_at AS DATE) AS created_date"
)

INCREMENTAL_QUESTION_LOAD_SQL = f"""WITH {LANDED_FLAT_CTE},
n AS (SELECT * FROM flat WHERE valid AND created_at >= (SELECT b FROM bound)
      AND NOT EXISTS (SELECT 1 FROM loaded_keys l WHERE l.key = flat.key)),
w AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY key ORDER BY last_edited_time DESC, fetched_at DESC) AS rn FROM n)
SELECT {STAGING_SELECT} FROM w WHERE rn = 1"""

LOAD_RUN_SUMMARY_SQL = f"""WITH {LANDED_FLAT_CTE},
n AS (SELECT * FROM flat WHERE valid AND created_at >= (SELECT b FROM bound)
      AND NOT EXISTS (SELECT 1 FROM loaded_keys l WHERE l.key = flat.key))
SELECT
  (SELECT COUNT(*) FROM api_responses) AS lines,
  (SELECT COUNT(*) FROM lines WHERE status_code = 200 AND NOT COALESCE(
     json_type(doc) = 'OBJECT' AND json_type(doc, '$.results') = 'ARRAY', false)) AS undecodable,
  (SELECT COUNT(*) FROM flat) AS pages,
  (SELECT COUNT(*) FROM flat WHERE NOT valid) AS rejected,
  (SELECT COUNT(*) FROM flat WHERE valid AND created_at < (SELECT b FROM bound)) AS before_bound,
  (SELECT COUNT(*) FROM flat WHERE valid AND created_at >= (SELECT b FROM bound)
     AND key IN (SELECT key FROM loaded_keys)) AS already_loaded,
  (SELECT COUNT(DISTINCT key) FROM n) AS written,
  (SELECT COUNT(DISTINCT key) FROM n) > 0 AS wrote"""

# The page rules over stored page rows (question_pages), with keys.
STORED_FLAT_CTE = r"""
parsed AS (
  SELECT COALESCE(id, '') AS page_id, last_edited_time, fetched_at,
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
    url AS page_url, parent.database_id AS database_id
  FROM question_pages),
flat AS (
  SELECT *, CASE WHEN page_id = '' THEN page_url ELSE page_id END AS key FROM parsed
  WHERE question_title IS NOT NULL AND difficulty IS NOT NULL AND created_at IS NOT NULL AND platform IS NOT NULL
    AND question_type IS NOT NULL AND question_status IS NOT NULL AND page_url IS NOT NULL),
loaded_keys AS (
  SELECT DISTINCT CASE WHEN page_id = '' THEN page_url ELSE page_id END AS key FROM loaded_questions)
"""

REPAIR_LOAD_FROM_DATE_SQL = f"""WITH {STORED_FLAT_CTE},
n AS (SELECT * FROM flat WHERE created_at >= TIMESTAMP '2024-09-01 00:00:00'
      AND NOT EXISTS (SELECT 1 FROM loaded_keys l WHERE l.key = flat.key)),
w AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY key ORDER BY last_edited_time DESC, fetched_at DESC) AS rn FROM n)
SELECT {STAGING_SELECT} FROM w WHERE rn = 1"""

UPSERT_PAGE_VERSIONS_SQL = f"""WITH {STORED_FLAT_CTE},
w AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY key ORDER BY last_edited_time DESC,
        fetched_at DESC) AS rn FROM flat) x WHERE rn = 1),
s AS (SELECT DISTINCT * FROM loaded_questions q WHERE NOT EXISTS (
        SELECT 1 FROM w WHERE w.key = CASE WHEN q.page_id = '' THEN q.page_url ELSE q.page_id END))
SELECT {STAGING_SELECT} FROM w
UNION ALL
SELECT page_id, question_title, difficulty, created_at, platform, company, question_type, question_link,
  question_status, page_url, created_date FROM s"""


# Jobs of this module that run as (spark, data_dir) -> DataFrame.
JOBS = (
    "incremental_question_load",
    "repair_load_from_date",
    "upsert_page_versions",
    "load_run_summary",
)
