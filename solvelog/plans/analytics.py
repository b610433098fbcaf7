"""Sketch-based estimates, tag clusters, near-duplicate titles and a daily forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvelog.constants import PLACEHOLDER_TAG, REPORT_CUTOFF
from solvelog.functions.dates import day_of, month_start
from solvelog.operators.filters import date_after
from solvelog.operators.graph import connected_components
from solvelog.operators.rollups import daily_counts
from solvelog.operators.similarity import near_duplicate_texts
from solvelog.session import workspace
from solvelog.sources.tables import read_facts


def approx_distinct_companies(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null tags per calendar month (HyperLogLog++, ~1% standard error)."""
    facts = read_facts(spark, data_dir).where(F.col("created_at").isNotNull())
    tags = facts.select(month_start(day_of("created_at")).alias("month"), F.explode("company").alias("tag")).where(
        F.col("tag").isNotNull()
    )
    return tags.groupBy("month").agg(F.approx_count_distinct("tag", rsd).alias("distinct_companies"))


def approx_top_companies(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.0095,
    tracked: int = 10000,
    cutoff: str = REPORT_CUTOFF,
) -> DataFrame:
    """Heavy-hitter tags after the cutoff from one pass over the facts.

    A frequent-items sketch (mergeable, built per task and combined) tracks up to `tracked` tags
    next to the exact total of occurrences; tags whose estimate reaches `share` of the total are
    reported. The sketch's error is a small fraction of the total (about 3.5 / tracked), well
    inside the gap between tags at 1% and tags below 0.9%.
    """
    tags = date_after(read_facts(spark, data_dir), cutoff).select(F.explode("company").alias("tag")).where(
        F.col("tag").isNotNull()
    )
    k = int(1 / share) + 10
    summary = tags.agg(
        F.expr(f"approx_top_k(tag, {k}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    items = summary.select("n", F.explode("top").alias("item")).select(
        F.col("item.item").alias("company"), F.col("item.count").cast("bigint").alias("question_solved"), "n"
    )
    return items.where(F.col("question_solved") >= F.col("n") * F.lit(share)).select("company", "question_solved")


def approx_daily_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per calendar month: active days, and estimated median and 90th percentile of daily counts."""
    daily = daily_counts(read_facts(spark, data_dir).where(F.col("created_at").isNotNull()))
    q = F.percentile_approx("daily_solved", [0.5, 0.9], accuracy)
    per_month = daily.groupBy(month_start("date").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("active_days"), q.alias("q")
    )
    return per_month.select(
        "month", "active_days", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90")
    )


def company_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags grouped into clusters linked by sharing a question (the 'N/A' placeholder excluded).

    Each row links its tags as a star around its smallest tag (k - 1 edges for k tags instead of
    all pairs), which connects exactly the same sets.
    """
    facts = read_facts(spark, data_dir)
    tags = F.array_distinct(
        F.filter(F.col("company"), lambda t: t.isNotNull() & (t != F.lit(PLACEHOLDER_TAG)))
    )
    rows = facts.select(tags.alias("tags")).where(F.size("tags") > 0)
    nodes = rows.select(F.explode("tags").alias("node")).distinct()
    edges = (
        rows.where(F.size("tags") > 1)
        .select(F.array_min("tags").alias("a"), F.explode("tags").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )
    labels = connected_components(spark, nodes, edges, workspace(spark, "company_components"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("company"), "component", "component_size")


COMPANY_COMPONENTS_SQL = """
WITH RECURSIVE
r AS (SELECT row_number() OVER () AS rid, company FROM question_facts),
t AS (SELECT DISTINCT rid, c FROM (SELECT rid, unnest(company) AS c FROM r) x WHERE c IS NOT NULL AND c <> 'N/A'),
e AS (SELECT DISTINCT a.c AS a, b.c AS b FROM t a JOIN t b ON a.rid = b.rid AND a.c <> b.c),
nodes AS (SELECT DISTINCT c AS node FROM t),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT reach.node, e.b FROM reach JOIN e ON reach.other = e.a)
SELECT node AS company, MIN(other) AS component, COUNT(DISTINCT other) AS component_size
FROM reach GROUP BY node
"""


def near_duplicate_titles(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct question titles whose word sets have Jaccard similarity >= threshold."""
    return near_duplicate_texts(read_facts(spark, data_dir), "question_title", threshold)


def daily_count_forecast(
    spark: SparkSession, data_dir: str, horizon_days: int = 28, half_life_days: float = 90.0
) -> DataFrame:
    """Questions per day for the `horizon_days` after the last active day.

    Model: a least-squares line through the counts of all days since the first (days without
    questions count 0), times the weekday's share of the mean, floored at 0. A day's weight halves
    every `half_life_days`. The daily counts are stored once; from there on there is one row per day.
    """
    counted = daily_counts(read_facts(spark, data_dir).where(F.col("created_at").isNotNull()))
    path = f"{workspace(spark, 'daily_count_forecast')}/daily"
    counted.write.parquet(path)
    daily = spark.read.parquet(path)
    first, last = daily.agg(F.min("date"), F.max("date")).first()
    if last is None:
        return spark.createDataFrame([], "date date, forecast double")
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    x = F.datediff("date", F.lit(last)).cast("double")
    history = days.join(daily, "date", "left").select(
        x.alias("x"),
        F.coalesce("daily_solved", F.lit(0)).cast("double").alias("y"),
        F.pow(F.lit(2.0), x / half_life_days).alias("w"),
        F.dayofweek("date").alias("weekday"),
    )
    w, x, y = F.col("w"), F.col("x"), F.col("y")
    fit = history.agg(
        *(F.sum(value).alias(name) for name, value in {"w": w, "x": w * x, "y": w * y, "xx": w * x * x, "xy": w * x * y}.items())
    ).first()
    mean, spread = fit.y / fit.w, fit.w * fit.xx - fit.x * fit.x
    slope = (fit.w * fit.xy - fit.x * fit.y) / spread if last > first else 0.0
    start = mean - slope * fit.x / fit.w
    share = history.groupBy("weekday").agg((F.sum(w * y) / F.sum(w) / mean).alias("share"))
    coming = spark.range(1, horizon_days + 1).select(
        F.date_add(F.lit(last), F.col("id").cast("int")).alias("date"), (F.col("id") * slope + start).alias("trend")
    )
    scored = coming.withColumn("weekday", F.dayofweek("date")).join(share, "weekday", "left")
    forecast = F.greatest(F.lit(0.0), F.col("trend") * F.coalesce("share", F.lit(1.0)))
    return scored.select("date", forecast.alias("forecast")).orderBy("date")


# Jobs of this module that run as (spark, data_dir) -> DataFrame.
JOBS = (
    "company_components",
    "approx_distinct_companies",
    "approx_top_companies",
    "approx_daily_quantiles",
    "near_duplicate_titles",
    "daily_count_forecast",
)
