"""Jobs over the staging table (one row per loaded page version, partitioned by created_date)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvelog.constants import EMPTY_HIGH_WATER_MARK, REPORT_CUTOFF, TAG_SEPARATOR_RE
from solvelog.functions.dates import date_lit
from solvelog.operators.filters import date_after, day_range
from solvelog.operators.rollups import count_by
from solvelog.schemas import FACT_COLUMNS, STAGING_COLUMNS
from solvelog.session import workspace
from solvelog.sinks.staging import StagingTable
from solvelog.sources.tables import read_loaded


def open_staging(spark: SparkSession, data_dir: str, job: str, home: str | None = None) -> tuple[StagingTable, str]:
    """The day-partitioned staging table in `home`, which continues the stored staging export of
    data_dir without copying it, and the folder that holds it.

    A lasting `home` makes each run go on from what earlier ones loaded; by default a run has its own."""
    root = home or workspace(spark, job)
    table = StagingTable(spark, f"{root}/staging", base=read_loaded(spark, data_dir))
    table.ensure()
    return table, root


def to_fact_rows(staging: DataFrame) -> DataFrame:
    """Staging rows narrowed to the fact columns, the joined company text split back into tags on
    the exact text ' | ' ('' gives an empty array, null stays null; a tag name that itself holds
    ' | ' comes back as two tags)."""
    company = F.when(F.col("company") == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(F.col("company"), TAG_SEPARATOR_RE)
    )
    return staging.select(*[company.alias(c) if c == "company" else F.col(c) for c in FACT_COLUMNS])


def facts_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows rebuilt from staging, one per staging row."""
    return to_fact_rows(read_loaded(spark, data_dir))


FACTS_FROM_STAGING_SQL = """
SELECT question_title, difficulty, created_at, platform,
  CASE WHEN company = '' THEN []::VARCHAR[] ELSE string_split(company, ' | ') END AS company
FROM loaded_questions
"""


def high_water_mark_of(staging: DataFrame, ts: str = "created_at") -> DataFrame:
    """One row: the calendar date of the newest creation time, or 1990-01-01 when there is none."""
    return staging.agg(
        F.coalesce(F.to_date(F.max(F.col(ts))), date_lit(EMPTY_HIGH_WATER_MARK)).alias("last_modified_date")
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date of the newest loaded question: where the next incremental load starts."""
    return high_water_mark_of(read_loaded(spark, data_dir))


HIGH_WATER_MARK_SQL = """
SELECT COALESCE(CAST(MAX(created_at) AS DATE), DATE '1990-01-01') AS last_modified_date
FROM loaded_questions
"""


def question_type_counts(spark: SparkSession, data_dir: str, cutoff: str = REPORT_CUTOFF) -> DataFrame:
    """Loaded rows per exact question type after the cutoff; null type forms (null, 0)."""
    return count_by(date_after(read_loaded(spark, data_dir), cutoff), "question_type")


QUESTION_TYPE_COUNTS_SQL = """
SELECT question_type, COUNT(question_type) AS question_solved FROM loaded_questions
WHERE CAST(created_at AS DATE) > DATE '2021-01-01' GROUP BY 1
"""


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded rows per exact status; null status forms (null, 0)."""
    return count_by(read_loaded(spark, data_dir), "question_status", out="questions")


STATUS_COUNTS_SQL = """
SELECT question_status, COUNT(question_status) AS questions FROM loaded_questions GROUP BY 1
"""


def solved_share_by_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact difficulty: loaded rows, rows marked exactly 'Solved', and their share."""
    loaded = read_loaded(spark, data_dir)
    agg = loaded.groupBy("difficulty").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count_if(F.col("question_status") == F.lit("Solved")).alias("solved"),
    )
    return agg.withColumn("solved_share", F.col("solved").cast("double") / F.col("questions").cast("double"))


SOLVED_SHARE_BY_DIFFICULTY_SQL = """
SELECT difficulty, COUNT(*) AS questions,
  COUNT(*) FILTER (WHERE question_status = 'Solved') AS solved,
  CAST(COUNT(*) FILTER (WHERE question_status = 'Solved') AS DOUBLE) / COUNT(*) AS solved_share
FROM loaded_questions GROUP BY difficulty
"""


def unsolved_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct loaded rows still marked 'UnSolved', per (platform, question type).

    The status filter runs before the distinct, so only unsolved rows are shuffled.
    """
    loaded = read_loaded(spark, data_dir)
    unsolved = loaded.where(F.col("question_status") == F.lit("UnSolved")).distinct()
    return unsolved.groupBy("platform", "question_type").agg(F.count(F.lit(1)).alias("unsolved"))


UNSOLVED_BY_PLATFORM_SQL = """
SELECT platform, question_type, COUNT(*) AS unsolved FROM (
  SELECT DISTINCT * FROM loaded_questions WHERE question_status = 'UnSolved') t
GROUP BY 1, 2
"""


def staging_day_range(
    spark: SparkSession, data_dir: str, first: str = "2024-03-01", last: str = "2024-03-31"
) -> DataFrame:
    """Staging rows of the days [first, last]; the filter reaches the scan, so of a table partitioned
    by day only those days are read."""
    return day_range(read_loaded(spark, data_dir), first, last)


STAGING_DAY_RANGE_SQL = """
SELECT * FROM loaded_questions WHERE created_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""


def days_with_repeats(staging: DataFrame) -> DataFrame:
    """created_date values holding at least two identical rows.

    Repeats always share their day, so rows are compared by a 64-bit hash within each day; only
    (day, hash) pairs are shuffled. A hash collision only marks an extra day for rewriting, whose
    rewrite leaves its content unchanged.
    """
    hashed = staging.select("created_date", F.xxhash64(*[F.col(c) for c in STAGING_COLUMNS]).alias("h"))
    return (
        hashed.groupBy("created_date", "h")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("created_date")
        .distinct()
    )


def dedupe_staging(table: StagingTable, scratch: str) -> None:
    """Rewrite only the day partitions that hold repeated rows, each distinct row kept once.

    The affected days (bounded by the calendar) become a static partition filter, so the rewrite
    reads only those partitions.
    """
    rows = table.read()
    days = [r[0] for r in days_with_repeats(rows).collect()]
    if days:
        table.replace_partitions(rows.where(F.col("created_date").isin(days)).dropDuplicates(), scratch)


def dedupe_loaded_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table without the repeats of rows loaded more than once (all eleven columns equal),
    written once, day by day."""
    table = StagingTable(spark, f"{workspace(spark, 'dedupe_loaded_questions')}/staging")
    table.ensure(seed=read_loaded(spark, data_dir).dropDuplicates())
    return table.read()


DEDUPE_LOADED_QUESTIONS_SQL = "SELECT DISTINCT * FROM loaded_questions"


def problem_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every practice problem once, however often it was logged: its titles, the companies that ask it, and
    whether it was ever solved.

    A problem is known by its link, or by its page where the link is missing."""
    loaded = read_loaded(spark, data_dir)
    page = F.coalesce(F.nullif("page_id", F.lit("")), "page_url")
    tags = F.when(F.col("company") != "", F.split("company", TAG_SEPARATOR_RE))
    return loaded.groupBy(F.coalesce(F.nullif("question_link", F.lit("")), page).alias("problem")).agg(
        F.array_sort(F.collect_set("question_title")).alias("titles"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(tags)))).alias("companies"),
        F.count_distinct(page).alias("pages"),
        F.coalesce(F.bool_or(F.col("question_status") == "Solved"), F.lit(False)).alias("solved"),
        F.min("created_date").alias("first_logged"),
        F.max("created_date").alias("last_logged"),
    )


PROBLEM_CATALOGUE_SQL = """
WITH l AS (
  SELECT *, COALESCE(NULLIF(page_id, ''), page_url) AS page,
    CASE WHEN company <> '' THEN string_split(company, ' | ') ELSE [] END AS tags
  FROM loaded_questions)
SELECT COALESCE(NULLIF(question_link, ''), page) AS problem,
  list_sort(COALESCE(list(DISTINCT question_title) FILTER (WHERE question_title IS NOT NULL), [])) AS titles,
  list_sort(list_distinct(flatten(list(tags)))) AS companies,
  COUNT(DISTINCT page) AS pages, COALESCE(bool_or(question_status = 'Solved'), false) AS solved,
  MIN(created_date) AS first_logged, MAX(created_date) AS last_logged
FROM l GROUP BY 1
"""


# Jobs of this module that run as (spark, data_dir) -> DataFrame.
JOBS = (
    "facts_from_staging",
    "high_water_mark",
    "staging_day_range",
    "dedupe_loaded_questions",
    "question_type_counts",
    "status_counts",
    "solved_share_by_difficulty",
    "unsolved_by_platform",
    "problem_catalogue",
)
