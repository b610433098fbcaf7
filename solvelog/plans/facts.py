"""Reports over the reporting fact table (question_title, difficulty, created_at, platform,
company array). Each job is one declarative plan; the *_SQL constants state the same results in
plain SQL over tables registered under their own names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solvelog.constants import PLACEHOLDER_TAG, REPORT_CUTOFF
from solvelog.functions.dates import day_of, iso_weekday, month_start, week_start
from solvelog.operators.filters import created_after, date_after
from solvelog.operators.rollups import count_by, count_by_tag, daily_counts
from solvelog.sources.tables import read_facts


def empty_tags():
    return F.array().cast("array<string>")


def _dated(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("created_at").isNotNull())


def _tags(facts: DataFrame, *keep: str) -> DataFrame:
    """Non-null tag occurrences with the requested row columns."""
    return facts.select(*keep, F.explode("company").alias("company")).where(
        F.col("company").isNotNull()
    )


# ---------------------------------------------------------------- filters and sorts

def date_after_filter(spark: SparkSession, data_dir: str, cutoff: str = REPORT_CUTOFF) -> DataFrame:
    """Fact rows whose calendar date is after the reporting cutoff."""
    return date_after(read_facts(spark, data_dir), cutoff)


DATE_AFTER_FILTER_SQL = """
SELECT question_title, difficulty, created_at, platform, company
FROM question_facts WHERE CAST(created_at AS DATE) > DATE '2021-01-01'
"""


def created_after_filter(spark: SparkSession, data_dir: str, bound: str = "2024-06-30") -> DataFrame:
    """Fact rows created strictly after a wall-clock bound."""
    return created_after(read_facts(spark, data_dir), bound)


CREATED_AFTER_FILTER_SQL = """
SELECT question_title, difficulty, created_at, platform, company
FROM question_facts WHERE created_at > TIMESTAMP '2024-06-30 00:00:00'
"""


def facts_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row, newest first, rows without a creation time first."""
    return read_facts(spark, data_dir).orderBy(F.desc_nulls_first("created_at"))


FACTS_NEWEST_FIRST_SQL = """
SELECT question_title, difficulty, created_at, platform, company FROM question_facts
ORDER BY created_at DESC NULLS FIRST
"""


# ---------------------------------------------------------------- counts after the cutoff

def company_counts(spark: SparkSession, data_dir: str, cutoff: str = REPORT_CUTOFF) -> DataFrame:
    """Tag occurrences per company after the cutoff; null tags form (null, 0)."""
    return count_by_tag(date_after(read_facts(spark, data_dir), cutoff), "company")


def difficulty_counts(spark: SparkSession, data_dir: str, cutoff: str = REPORT_CUTOFF) -> DataFrame:
    """Rows per exact difficulty after the cutoff; null difficulty forms (null, 0)."""
    return count_by(date_after(read_facts(spark, data_dir), cutoff), "difficulty")


DIFFICULTY_COUNTS_SQL = """
SELECT difficulty, COUNT(difficulty) AS question_solved FROM question_facts
WHERE CAST(created_at AS DATE) > DATE '2021-01-01' GROUP BY 1
"""


def platform_counts(spark: SparkSession, data_dir: str, cutoff: str = REPORT_CUTOFF) -> DataFrame:
    """Rows per exact platform after the cutoff; null platform forms (null, 0)."""
    return count_by(date_after(read_facts(spark, data_dir), cutoff), "platform")


PLATFORM_COUNTS_SQL = """
SELECT platform, COUNT(platform) AS question_solved FROM question_facts
WHERE CAST(created_at AS DATE) > DATE '2021-01-01' GROUP BY 1
"""


def top10_companies(spark: SparkSession, data_dir: str, k: int = 10, cutoff: str = REPORT_CUTOFF) -> DataFrame:
    """Tags ranked by occurrences after the cutoff, without null and the placeholder; ties at the
    k-th place are all kept.

    A tag's rank depends on its count alone, so only the counts are ranked, one row each and at most
    the k largest, however many tags share one.
    """
    counts = count_by_tag(date_after(read_facts(spark, data_dir), cutoff), "company").where(
        F.col("company").isNotNull() & (F.col("company") != F.lit(PLACEHOLDER_TAG))
    )
    sizes = counts.groupBy("question_solved").agg(F.count("*").alias("tags")).orderBy(F.desc("question_solved")).limit(k)
    largest_first = Window.orderBy(F.desc("question_solved"))
    before = F.sum("tags").over(largest_first) - F.col("tags")
    ranks = sizes.select("question_solved", (before + 1).cast("int").alias("rank")).where(F.col("rank") <= k)
    ranked = counts.join(ranks, "question_solved").select("company", "question_solved", "rank")
    return ranked.orderBy("rank", "company")


TOP10_COMPANIES_SQL = """
WITH c AS (
  SELECT company, COUNT(*) AS question_solved FROM (
    SELECT unnest(company) AS company FROM question_facts
    WHERE CAST(created_at AS DATE) > DATE '2021-01-01') t
  WHERE company IS NOT NULL AND company <> 'N/A' GROUP BY 1),
r AS (SELECT company, question_solved,
        CAST(RANK() OVER (ORDER BY question_solved DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10 ORDER BY rank, company
"""


def company_difficulty_matrix(spark: SparkSession, data_dir: str, cutoff: str = REPORT_CUTOFF) -> DataFrame:
    """Per tag, occurrences on Easy, Medium, Hard and any other difficulty, and their total."""
    tags = _tags(date_after(read_facts(spark, data_dir), cutoff), "difficulty")
    d = F.col("difficulty")
    known = d.isin("Easy", "Medium", "Hard")
    return tags.groupBy("company").agg(
        F.count_if(d == F.lit("Easy")).alias("easy"),
        F.count_if(d == F.lit("Medium")).alias("medium"),
        F.count_if(d == F.lit("Hard")).alias("hard"),
        F.count_if(F.coalesce(~known, F.lit(True))).alias("other"),
        F.count(F.lit(1)).alias("total"),
    )


COMPANY_DIFFICULTY_MATRIX_SQL = """
WITH t AS (
  SELECT difficulty, unnest(company) AS company FROM question_facts
  WHERE CAST(created_at AS DATE) > DATE '2021-01-01')
SELECT company,
  COUNT(*) FILTER (WHERE difficulty = 'Easy') AS easy,
  COUNT(*) FILTER (WHERE difficulty = 'Medium') AS medium,
  COUNT(*) FILTER (WHERE difficulty = 'Hard') AS hard,
  COUNT(*) FILTER (WHERE difficulty IS NULL OR difficulty NOT IN ('Easy', 'Medium', 'Hard')) AS other,
  COUNT(*) AS total
FROM t WHERE company IS NOT NULL GROUP BY company
"""


def activity_rollup(spark: SparkSession, data_dir: str, cutoff: str = REPORT_CUTOFF) -> DataFrame:
    """Counts after the cutoff by day, by difficulty, by tag and in total. The total has its row even
    when nothing is after the cutoff. Rows are counted as they are; only the tags are expanded."""
    rows = date_after(read_facts(spark, data_dir), cutoff).select(day_of("created_at").alias("date"), "difficulty", "company")
    questions = F.count(F.lit(1)).alias("questions")
    by_row = rows.groupingSets([["date"], ["difficulty"]], "date", "difficulty").agg(F.grouping("date").alias("g"), questions)
    none = F.lit(None).cast("string")
    by_row = by_row.select(
        F.when(F.col("g") == 0, "day").otherwise("difficulty").alias("grouping"), "date", "difficulty",
        none.alias("company"), "questions",
    )
    tags = rows.select(F.explode("company").alias("company")).where(F.col("company").isNotNull())
    by_tag = tags.groupBy("company").agg(questions)
    no_date = F.lit(None).cast("date")
    by_tag = by_tag.select(F.lit("company"), no_date, none, "company", "questions")
    return by_row.union(by_tag).union(rows.agg(questions).select(F.lit("all"), no_date, none, none, "questions"))


ACTIVITY_ROLLUP_SQL = """
WITH r AS (SELECT * FROM question_facts WHERE CAST(created_at AS DATE) > DATE '2021-01-01')
SELECT 'day' AS grouping, CAST(created_at AS DATE) AS date, NULL::VARCHAR AS difficulty,
       NULL::VARCHAR AS company, COUNT(*) AS questions FROM r GROUP BY 2
UNION ALL
SELECT 'difficulty', NULL::DATE, difficulty, NULL::VARCHAR, COUNT(*) FROM r GROUP BY 3
UNION ALL
SELECT 'company', NULL::DATE, NULL::VARCHAR, company, COUNT(*) FROM
  (SELECT unnest(company) AS company FROM r) t WHERE company IS NOT NULL GROUP BY 4
UNION ALL
SELECT 'all', NULL::DATE, NULL::VARCHAR, NULL::VARCHAR, COUNT(*) FROM r
"""


# ---------------------------------------------------------------- time series

def daily_solved_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per calendar day over the whole table, oldest first; null times give (null, 0), last."""
    return daily_counts(read_facts(spark, data_dir)).orderBy(F.asc_nulls_last("date"))


DAILY_SOLVED_REPORT_SQL = """
SELECT CAST(created_at AS DATE) AS date, COUNT(CAST(created_at AS DATE)) AS daily_solved
FROM question_facts GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def daily_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily counts under the stored daily table's names (created_at, question_solved),
    newest day first with the null row first."""
    return daily_counts(read_facts(spark, data_dir), day="created_at", out="question_solved").orderBy(
        F.desc_nulls_first("created_at")
    )


DAILY_NEWEST_FIRST_SQL = """
SELECT CAST(created_at AS DATE) AS created_at, COUNT(CAST(created_at AS DATE)) AS question_solved
FROM question_facts GROUP BY 1 ORDER BY 1 DESC NULLS FIRST
"""


def daily_counts_by_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (day, exact difficulty), null difficulty its own group."""
    facts = _dated(read_facts(spark, data_dir))
    return facts.groupBy(day_of("created_at").alias("date"), "difficulty").agg(
        F.count(F.lit(1)).alias("questions")
    )


DAILY_COUNTS_BY_DIFFICULTY_SQL = """
SELECT CAST(created_at AS DATE) AS date, difficulty, COUNT(*) AS questions
FROM question_facts WHERE created_at IS NOT NULL GROUP BY 1, 2
"""


def daily_company_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag occurrences per (day, tag)."""
    tags = _tags(_dated(read_facts(spark, data_dir)).select(day_of("created_at").alias("date"), "company"), "date")
    return tags.groupBy("date", "company").agg(F.count(F.lit(1)).alias("questions"))


DAILY_COMPANY_COUNTS_SQL = """
SELECT date, company, COUNT(*) AS questions FROM (
  SELECT CAST(created_at AS DATE) AS date, unnest(company) AS company
  FROM question_facts WHERE created_at IS NOT NULL) t
WHERE company IS NOT NULL GROUP BY 1, 2
"""


def daily_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each active day's count and the running total up to it.

    The window runs over one row per calendar day (bounded by the calendar, not the data).
    """
    daily = daily_counts(_dated(read_facts(spark, data_dir)))
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_total", F.sum("daily_solved").over(w)).orderBy("date")


DAILY_RUNNING_TOTAL_SQL = """
WITH d AS (SELECT CAST(created_at AS DATE) AS date, COUNT(*) AS daily_solved
           FROM question_facts WHERE created_at IS NOT NULL GROUP BY 1)
SELECT date, daily_solved, SUM(daily_solved) OVER (ORDER BY date) AS running_total
FROM d ORDER BY date
"""


def weekly_solved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and active days per Monday-based week (first per day, then per week)."""
    daily = daily_counts(_dated(read_facts(spark, data_dir)))
    return daily.groupBy(week_start("date").alias("week_start")).agg(
        F.sum("daily_solved").cast("bigint").alias("questions"),
        F.count(F.lit(1)).cast("int").alias("active_days"),
    )


WEEKLY_SOLVED_SQL = """
SELECT CAST(date_trunc('week', CAST(created_at AS DATE)) AS DATE) AS week_start,
       COUNT(*) AS questions, CAST(COUNT(DISTINCT CAST(created_at AS DATE)) AS INTEGER) AS active_days
FROM question_facts WHERE created_at IS NOT NULL GROUP BY 1
"""


def monthly_solved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (calendar month, exact difficulty)."""
    facts = _dated(read_facts(spark, data_dir))
    return facts.groupBy(month_start(day_of("created_at")).alias("month"), "difficulty").agg(
        F.count(F.lit(1)).alias("questions")
    )


MONTHLY_SOLVED_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, difficulty, COUNT(*) AS questions
FROM question_facts WHERE created_at IS NOT NULL GROUP BY 1, 2
"""


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (ISO weekday 1-7, hour 0-23) of the UTC wall-clock creation time."""
    facts = _dated(read_facts(spark, data_dir))
    return facts.groupBy(
        iso_weekday("created_at").alias("weekday"), F.hour("created_at").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("questions"))


WEEKDAY_HOUR_PROFILE_SQL = """
SELECT CAST(isodow(created_at) AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour,
       COUNT(*) AS questions
FROM question_facts WHERE created_at IS NOT NULL GROUP BY 1, 2
"""


def solve_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive active days (gaps and islands over one row per day)."""
    daily = daily_counts(_dated(read_facts(spark, data_dir)))
    island = F.date_sub(F.col("date"), F.row_number().over(Window.orderBy("date")))
    return (
        daily.withColumn("_island", island)
        .groupBy("_island")
        .agg(
            F.min("date").alias("streak_start"),
            F.max("date").alias("streak_end"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.sum("daily_solved").cast("bigint").alias("questions"),
        )
        .drop("_island")
    )


SOLVE_STREAKS_SQL = """
WITH d AS (SELECT CAST(created_at AS DATE) AS date, COUNT(*) AS n
           FROM question_facts WHERE created_at IS NOT NULL GROUP BY 1),
g AS (SELECT date, n, date - CAST(ROW_NUMBER() OVER (ORDER BY date) AS INTEGER) AS island FROM d)
SELECT MIN(date) AS streak_start, MAX(date) AS streak_end, CAST(COUNT(*) AS INTEGER) AS days,
       SUM(n) AS questions FROM g GROUP BY island
"""


# ---------------------------------------------------------------- company tags

def first_seen_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: first and last active day and the number of occurrences."""
    tags = _tags(_dated(read_facts(spark, data_dir)).select(day_of("created_at").alias("d"), "company"), "d")
    return tags.groupBy("company").agg(
        F.min("d").alias("first_seen"),
        F.max("d").alias("last_seen"),
        F.count(F.lit(1)).alias("occurrences"),
    )


FIRST_SEEN_COMPANIES_SQL = """
SELECT company, MIN(d) AS first_seen, MAX(d) AS last_seen, COUNT(*) AS occurrences FROM (
  SELECT CAST(created_at AS DATE) AS d, unnest(company) AS company
  FROM question_facts WHERE created_at IS NOT NULL) t
WHERE company IS NOT NULL GROUP BY company
"""


def new_companies_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tags first seen in each calendar month."""
    first = first_seen_companies(spark, data_dir)
    return first.groupBy(month_start("first_seen").alias("month")).agg(
        F.count(F.lit(1)).alias("new_companies")
    )


NEW_COMPANIES_BY_MONTH_SQL = """
WITH f AS (
  SELECT company, MIN(d) AS first_seen FROM (
    SELECT CAST(created_at AS DATE) AS d, unnest(company) AS company
    FROM question_facts WHERE created_at IS NOT NULL) t
  WHERE company IS NOT NULL GROUP BY company)
SELECT CAST(date_trunc('month', first_seen) AS DATE) AS month, COUNT(*) AS new_companies
FROM f GROUP BY 1
"""


def normalize_tag(col: str = "company"):
    """Surrounding white space removed and lower-cased (Unicode default case mapping)."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized tags spelled in two or more raw ways, with the spellings and total occurrences.

    Occurrences are first counted per raw spelling (map-side combined), so the second aggregate
    holds one row per distinct spelling and its spelling list is bounded by those.
    """
    per_spelling = _tags(read_facts(spark, data_dir)).groupBy("company").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_spelling.groupBy(normalize_tag().alias("normalized")).agg(
        F.array_sort(F.collect_list("company")).alias("spellings"),
        F.sum("n").cast("bigint").alias("occurrences"),
    )
    return grouped.where(F.size("spellings") >= 2)




def company_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows tagged with both companies of each unordered pair (a < b by code point).

    Pairs are formed inside each row's own small tag set with higher-order functions, then
    counted with a map-side combined aggregate.
    """
    facts = read_facts(spark, data_dir)
    tags = F.array_sort(F.array_distinct(F.filter(F.col("company"), lambda t: t.isNotNull())))
    pairs = F.flatten(
        F.transform(
            F.col("_tags"),
            lambda a, i: F.transform(
                F.slice(F.col("_tags"), i + 2, F.greatest(F.size(F.col("_tags")), F.lit(1))),
                lambda b: F.struct(a.alias("company_a"), b.alias("company_b")),
            ),
        )
    )
    exploded = (
        facts.select(tags.alias("_tags"))
        .where(F.size("_tags") >= 2)
        .select(F.explode(pairs).alias("p"))
        .select("p.company_a", "p.company_b")
    )
    return exploded.groupBy("company_a", "company_b").agg(F.count(F.lit(1)).alias("questions"))


COMPANY_PAIRS_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, company FROM question_facts),
t AS (SELECT DISTINCT rid, c FROM (SELECT rid, unnest(company) AS c FROM r) x WHERE c IS NOT NULL)
SELECT a.c AS company_a, b.c AS company_b, COUNT(*) AS questions
FROM t a JOIN t b ON a.rid = b.rid AND a.c < b.c GROUP BY 1, 2
"""


# Jobs of this module that run as (spark, data_dir) -> DataFrame.
JOBS = (
    "daily_solved_report",
    "created_after_filter",
    "date_after_filter",
    "company_counts",
    "difficulty_counts",
    "facts_newest_first",
    "daily_newest_first",
    "top10_companies",
    "platform_counts",
    "daily_counts_by_difficulty",
    "daily_company_counts",
    "activity_rollup",
    "company_difficulty_matrix",
    "daily_running_total",
    "weekly_solved",
    "monthly_solved",
    "solve_streaks",
    "first_seen_companies",
    "new_companies_by_month",
    "company_name_variants",
    "company_pairs",
    "weekday_hour_profile",
)
