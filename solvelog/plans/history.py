"""What the fetched copies of pages tell about their past, and facts in one spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solvelog.functions.pages import page_key
from solvelog.operators.flatten import flatten_pages
from solvelog.plans.facts import normalize_tag
from solvelog.plans.loads import STORED_FLAT_CTE, classify_page_rows
from solvelog.schemas import FACT_COLUMNS, FACT_SCHEMA
from solvelog.session import workspace
from solvelog.sources.tables import read_facts, read_loaded, read_pages

CONTENT = (
    "question_title", "difficulty", "platform", "company", "question_type", "question_link", "question_status",
)


def page_periods(pages: DataFrame) -> DataFrame:
    """One row per period in which a page's content stayed the same.

    A version is an edit time; of its copies the one fetched last counts. Exact repeats and copies are
    reduced in each task before anything is shuffled, so a window holds one row per version of a page.
    """
    flat = flatten_pages(pages.where("id is not null"), "last_edited_time", "fetched_at")
    latest = F.max(F.struct("fetched_at", F.struct(*CONTENT).alias("content"))).getField("content")
    versions = flat.groupBy("page_id", "last_edited_time").agg(latest.alias("content"))
    in_order = Window.partitionBy("page_id").orderBy("last_edited_time")
    same = F.lag("content").over(in_order).eqNullSafe(F.col("content"))
    starts = versions.withColumn("same", same).where("not same")
    following = F.lead("last_edited_time").over(in_order)
    return starts.select(
        "page_id", "content.*", F.col("last_edited_time").alias("valid_from"), following.alias("valid_to"),
        following.isNull().alias("is_current"),
    )


def page_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of every tracker page. Its periods have no gaps."""
    found = page_periods(read_pages(spark, data_dir))
    return found.select("page_id", *CONTENT, "valid_from", "valid_to", "is_current")


PAGE_VERSION_HISTORY_SQL = """
WITH f AS (
  SELECT id AS page_id, last_edited_time, fetched_at, {
    'a': properties.Questions.title[1].text.content, 'b': properties.Difficulty.select.name,
    'c': properties.Platform.select.name,
    'd': COALESCE(array_to_string(list_filter(list_transform(properties.Company.multi_select, lambda t: t.name),
         lambda t: t IS NOT NULL), ' | '), ''),
    'e': properties.question_type.select.name, 'f': properties.question_link.url,
    'g': properties.Status.status.name} AS c
  FROM question_pages WHERE id IS NOT NULL),
v AS (SELECT page_id, last_edited_time, arg_max(c, fetched_at) AS c FROM f GROUP BY 1, 2),
s AS (SELECT *, LAG(c) OVER w AS before, ROW_NUMBER() OVER w AS n FROM v
      WINDOW w AS (PARTITION BY page_id ORDER BY last_edited_time)),
p AS (SELECT *, LEAD(last_edited_time) OVER (PARTITION BY page_id ORDER BY last_edited_time) AS valid_to
      FROM s WHERE n = 1 OR c IS DISTINCT FROM before)
SELECT page_id, c.a AS question_title, c.b AS difficulty, c.c AS platform, c.d AS company, c.e AS question_type,
  c.f AS question_link, c.g AS question_status, last_edited_time AS valid_from, valid_to,
  valid_to IS NULL AS is_current
FROM p
"""


def unsolved_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every day with an edit, how many pages were unsolved and how many solved at its end.

    Each page adds one to a count on the day it takes the status and removes it on the day it loses it;
    the running sum then has one row per day."""
    flat = flatten_pages(read_pages(spark, data_dir).where("id is not null"), "last_edited_time", "fetched_at")
    latest = F.max(F.struct("fetched_at", F.struct(*CONTENT).alias("content"))).getField("content")
    versions = flat.groupBy("page_id", "last_edited_time").agg(latest.getField("question_status").alias("status"))
    text = F.substring("last_edited_time", 1, 10)
    date = F.when(text.rlike(r"^(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))
    dated = versions.withColumn("date", date).where("date is not null")
    last = F.max(F.struct("last_edited_time", "status")).getField("status")
    by_day = dated.groupBy("page_id", "date").agg(last.alias("status"))
    before = F.lag("status").over(Window.partitionBy("page_id").orderBy("date"))

    def change(status: str):
        return F.count_if(F.col("status") == status) - F.count_if(F.col("before") == status)

    days = by_day.withColumn("before", before).groupBy("date").agg(change("UnSolved").alias("u"), change("Solved").alias("s"))
    so_far = Window.orderBy("date")  # one row per day
    return days.select("date", F.sum("u").over(so_far).alias("unsolved"), F.sum("s").over(so_far).alias("solved"))


def common_spellings(values: DataFrame, column: str) -> DataFrame:
    """values(column) -> (raw, clean): for each spelling the most frequent one that differs from it only
    in case or outer white space; of equally frequent ones the smallest."""
    counts = values.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("raw")).agg(F.count("*").alias("n"))
    counts = counts.withColumn("key", normalize_tag("raw"))
    best = counts.groupBy("key").agg(F.min(F.struct(-F.col("n"), "raw")).getField("raw").alias("clean"))
    return counts.join(best, "key").select("raw", "clean")


def clean_question_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facts with one spelling per difficulty, platform and company tag, written as a table.

    Tag lists are cleaned once per distinct list, not once per row."""
    facts = read_facts(spark, data_dir)
    cleaned = facts
    for column in ("difficulty", "platform"):
        names = common_spellings(facts, column).withColumnRenamed("clean", f"clean_{column}")
        cleaned = cleaned.join(names, F.col(column) == F.col("raw"), "left").drop("raw")
    names = common_spellings(facts.select(F.explode("company").alias("tag")), "tag")
    lists = facts.where(F.size("company") > 0).groupBy("company").agg(F.count("*").alias("rows"))
    tags = lists.select("company", F.posexplode("company").alias("place", "tag")).join(names, F.col("tag") == F.col("raw"))
    first = tags.groupBy("company", "clean").agg(F.min("place").alias("place"))
    ordered = F.array_sort(F.collect_list(F.struct("place", "clean"))).getField("clean")
    lists = first.groupBy(F.col("company").alias("raw")).agg(ordered.alias("clean_company"))
    cleaned = cleaned.join(lists, F.col("company") == F.col("raw"), "left")
    no_tags = F.when(F.col("company").isNotNull(), F.array().cast("array<string>"))
    new = {
        "difficulty": F.col("clean_difficulty"),
        "platform": F.col("clean_platform"),
        "company": F.coalesce("clean_company", no_tags),
    }
    path = f"{workspace(spark, 'clean_question_facts')}/facts"
    cleaned.select(*(new.get(name, F.col(name)).alias(name) for name in FACT_COLUMNS)).write.parquet(path)
    return spark.read.schema(FACT_SCHEMA).parquet(path)


def outdated_staging_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staging value that the tracker has changed since the page was loaded. Loads go by creation date,
    so they never fetch edits.

    Pages are compared with their newest valid copy. A page staged several times gives a row per wrong value."""
    valid = classify_page_rows(read_pages(spark, data_dir)).where("reject_reason is null")
    newest = F.max(F.struct("last_edited_time", "fetched_at", *CONTENT)).alias("now")
    current = valid.groupBy(page_key().alias("page_key")).agg(newest)
    key = page_key(F.coalesce("page_id", F.lit("")))
    staged = read_loaded(spark, data_dir).select(key.alias("page_key"), *CONTENT)
    values = [
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("staged_value"), F.col("now")[name].alias("current_value"))
        for name in CONTENT
    ]
    wrong = F.filter(F.array(*values), lambda value: ~value["staged_value"].eqNullSafe(value["current_value"]))
    compared = staged.join(current, "page_key").select("page_key", F.inline(wrong), F.col("now.last_edited_time"))
    return compared.select("page_key", "column_name", "staged_value", "current_value", "last_edited_time").distinct()


OUTDATED_STAGING_VALUES_SQL = f"""WITH {STORED_FLAT_CTE},
w AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY key ORDER BY last_edited_time DESC NULLS LAST,
        fetched_at DESC NULLS LAST, {", ".join(f"{name} DESC NULLS LAST" for name in CONTENT)}) AS rn FROM flat) x WHERE rn = 1),
s AS (SELECT *, CASE WHEN COALESCE(page_id, '') = '' THEN page_url ELSE page_id END AS key FROM loaded_questions)
""" + " UNION ".join(
    f"SELECT s.key AS page_key, '{name}' AS column_name, s.{name} AS staged_value, w.{name} AS current_value, "
    f"w.last_edited_time FROM s JOIN w ON s.key = w.key WHERE s.{name} IS DISTINCT FROM w.{name}"
    for name in CONTENT
)


# Jobs of this module that run as (spark, data_dir) -> DataFrame.
JOBS = (
    "page_version_history",
    "unsolved_backlog",
    "clean_question_facts",
    "outdated_staging_values",
)
