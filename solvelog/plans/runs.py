"""Loads that depend on what other loads did: a series of daily runs, and loads that fail whole.

Both append to one lasting staging table (see sinks.snapshots): the rows of a run and the record that it
is done appear together, so a run that breaks off leaves nothing behind.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solvelog import storage
from solvelog.constants import EMPTY_HIGH_WATER_MARK
from solvelog.functions.dates import utc_date
from solvelog.functions.pages import page_key
from solvelog.operators.joins import stored_matches
from solvelog.plans.loads import LANDED_FLAT_CTE, NEWEST, classified_rejects, classify_lines
from solvelog.schemas import STAGING_COLUMNS, STAGING_SCHEMA
from solvelog.session import workspace
from solvelog.sinks.rejects import RejectsTable
from solvelog.sinks.snapshots import SnapshotTable
from solvelog.sources.tables import read_loaded, read_response_lines


RUN_SCHEMA = T.StructType([T.StructField("run_date", T.DateType()), *STAGING_SCHEMA.fields])


def staging_runs(spark: SparkSession, root: str) -> SnapshotTable:
    """A staging table that grows run by run, partitioned by the run's date and created_date."""
    return SnapshotTable(spark, f"{root}/staging", RUN_SCHEMA, ("run_date", "created_date"))


def days_run(table: SnapshotTable) -> set[dt.date]:
    """The dates whose runs added rows, from the folder listing alone."""
    names = table.complete_versions().values()
    found = (folder for name in names for folder in storage.list_dirs(table.spark, f"{table.path}/{name}"))
    return {dt.date.fromisoformat(folder.split("=", 1)[1]) for folder in found if folder.startswith("run_date=")}


def midnight(day: dt.date) -> Column:
    return F.lit(f"{day} 00:00:00+00:00").cast("timestamp")


def without_stored(pages: DataFrame, stored: DataFrame, run_dir: str) -> DataFrame:
    """Pages (with their `key`) whose key no stored row has. Keys are stored first, so that Spark knows
    how many there are when it chooses the join."""
    spark = pages.sparkSession
    pages.select("key").distinct().write.parquet(f"{run_dir}/keys")
    known = stored_matches(spark.read.parquet(f"{run_dir}/keys"), stored.select(page_key().alias("key")))
    known.write.parquet(f"{run_dir}/known")
    return pages.join(spark.read.parquet(f"{run_dir}/known"), "key", "left_anti")


def stored_rows(earlier: DataFrame, table: SnapshotTable) -> DataFrame:
    return earlier.select(*STAGING_COLUMNS).union(table.read_all().select(*STAGING_COLUMNS))


def newest_day(stored: DataFrame) -> dt.date:
    return stored.agg(F.max("created_date")).first()[0] or dt.date.fromisoformat(EMPTY_HIGH_WATER_MARK)


def classified_by_day(lines: DataFrame, run_dir: str) -> DataFrame:
    """The lines' pages, classified (see loads.classify_lines) and stored, with the UTC date of their fetch."""
    classified = classify_lines(lines).withColumn("run_date", utc_date("fetched_at"))
    classified.write.parquet(f"{run_dir}/classified")
    return lines.sparkSession.read.schema(classified.schema).parquet(f"{run_dir}/classified")


def assign_to_runs(new: DataFrame, newest: dt.date, run_dir: str) -> DataFrame:
    """What each run of a series adds: pages(run_date, key, ...) that staging lacks -> staging rows with
    their run_date. `newest` is the newest day in staging before the first of these runs.

    A run's bound is the newest day that the runs before it left, so it is known only once they are done.
    The bounds are first taken from all pages fetched before. If the runs then come out with other
    bounds, those are tried next; each time at least one more run is final. Since a page's creation time
    hardly ever changes, the first bounds are nearly always right, and a hundred runs cost as much as one.
    """
    spark = new.sparkSession
    seen = dict(new.groupBy("run_date").agg(F.max("created_date")).collect())
    days, bounds, rows = sorted(seen), None, None
    while True:
        before, bounds = bounds, {}
        bound = newest
        for day in days:
            bounds[day] = bound
            bound = max(bound, seen.get(day, bound))
        if bounds == before:
            return rows
        first = spark.createDataFrame(list(bounds.items()), "run_date date, bound date")
        run = F.struct(-F.unix_date("run_date"), *NEWEST)
        added = F.max_by(F.struct("run_date", *STAGING_COLUMNS), run)
        in_range = new.join(F.broadcast(first), "run_date").where("created_date >= bound")  # a row per day
        folder = f"{run_dir}/rows-{uuid.uuid4().hex}"
        in_range.groupBy("key").agg(added.alias("row")).select("row.*").write.parquet(folder)
        rows = spark.read.schema(RUN_SCHEMA).parquet(folder)
        seen = dict(rows.groupBy("run_date").agg(F.max("created_date")).collect())


def run_pending_days(
    lines: DataFrame, earlier: DataFrame, table: SnapshotTable, rejects: RejectsTable, run_dir: str, at_once: int = 31
) -> None:
    """Load landed lines into `table`, one run per UTC date of their fetch, oldest first.

    `earlier` holds staging rows from before the first run. A run loads the valid pages created on or
    after the newest day in staging, except those whose key staging has; so it depends on the runs before
    it. Up to `at_once` runs appear in the table together. Days whose runs added rows aren't run again.
    """
    day = utc_date("fetched_at")
    done = days_run(table)
    pending = sorted({r[0] for r in lines.select(day).distinct().collect()} - done)
    for start in range(0, len(pending), at_once):
        days, part = pending[start : start + at_once], f"{run_dir}/{start}"
        within = (F.col("fetched_at") >= midnight(days[0])) & (F.col("fetched_at") < midnight(days[-1] + dt.timedelta(1)))
        classified = classified_by_day(lines.where(within & day.isin(days)), part)
        rejects.add(classified_rejects(classified))
        valid = classified.where("kind = 'page' and reject_reason is null").withColumn("key", page_key())
        stored = stored_rows(earlier, table)
        without_stored(valid, stored, part).write.parquet(f"{part}/new")
        new = lines.sparkSession.read.schema(valid.schema).parquet(f"{part}/new")
        rows = assign_to_runs(new, newest_day(stored), part)
        if not rows.isEmpty():
            table.write(rows, (table.current_version() or 0) + 1)


def continued_question_loads(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """The rows that each daily run added to staging, with the run's date.

    With a lasting `home` folder, the series goes on where it stopped; doing it all again adds nothing."""
    root = home or workspace(spark, "continued_question_loads")
    table = staging_runs(spark, root)
    rejects = RejectsTable(spark, f"{root}/rejects")
    run_dir = workspace(spark, "continued_question_loads-run")
    run_pending_days(read_response_lines(spark, data_dir), read_loaded(spark, data_dir), table, rejects, run_dir)
    return table.read_all().drop("version")


BATCH = ["database_id", "run_date"]


def load_good_batches(
    lines: DataFrame, earlier: DataFrame, table: SnapshotTable, rejects: RejectsTable, run_dir: str
) -> DataFrame:
    """Load landed lines into `table` in batches, one per database and UTC date of the fetch, and report on
    each batch: pages, bad_pages, bad_lines, failed, written.

    A bad page or an undecodable body fails its batch, of which nothing is loaded. A page that several good
    batches carry belongs to the earliest (by date, then database). All batches are loaded in one step, so a
    load that breaks off has loaded none.
    """
    spark = lines.sparkSession
    classified = classified_by_day(lines, run_dir)
    bad = F.col("reject_reason").isNotNull()
    is_page = F.col("kind") == "page"
    counts = classified.groupBy(BATCH).agg(
        F.count_if(is_page).alias("pages"),
        F.count_if(is_page & bad).alias("bad_pages"),
        F.count_if(~is_page & bad).alias("bad_lines"),
    )
    counts.withColumn("failed", F.expr("bad_pages + bad_lines > 0")).write.parquet(f"{run_dir}/batches")
    batches = spark.read.parquet(f"{run_dir}/batches")

    stored = stored_rows(earlier, table)
    pages = classified.where(is_page & ~bad & (F.col("created_date") >= F.lit(newest_day(stored))))
    good = pages.join(batches.where("not failed").select(BATCH), BATCH, "left_semi").withColumn("key", page_key())
    row, newest_first = F.struct(*STAGING_COLUMNS), F.struct(*NEWEST)
    by_batch = without_stored(good, stored, run_dir).groupBy("key", *BATCH).agg(F.max_by(row, newest_first).alias("row"))
    earliest = by_batch.groupBy("key").agg(F.min_by(F.struct("row", *BATCH), F.struct("run_date", "database_id")).alias("first"))
    earliest.select("first.row.*", *[f"first.{name}" for name in BATCH]).write.parquet(f"{run_dir}/rows")
    rows = spark.read.parquet(f"{run_dir}/rows")

    rejects.add(classified_rejects(classified))
    if not rows.isEmpty():
        table.write(rows, (table.current_version() or 0) + 1)
    written = rows.groupBy(BATCH).agg(F.count("*").alias("written"))
    columns = [*BATCH, "pages", "bad_pages", "bad_lines", "failed", F.coalesce("written", F.lit(0)).alias("written")]
    return batches.join(written, BATCH, "left").select(columns)


def strict_question_load(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """What became of each batch of landed pages: loaded whole, or failed for one bad page or body."""
    root = home or workspace(spark, "strict_question_load")
    table = staging_runs(spark, root)
    rejects = RejectsTable(spark, f"{root}/rejects")
    run_dir = workspace(spark, "strict_question_load-run")
    return load_good_batches(read_response_lines(spark, data_dir), read_loaded(spark, data_dir), table, rejects, run_dir)


STRICT_QUESTION_LOAD_SQL = f"""WITH {LANDED_FLAT_CTE},
dated AS (
  SELECT response_id, database_id, CAST(timezone('UTC', fetched_at) AS DATE) AS run_date,
    status_code = 200 AND NOT COALESCE(json_type(doc) = 'OBJECT' AND json_type(doc, '$.results') = 'ARRAY', false) AS bad
  FROM lines),
paged AS (
  SELECT response_id, COUNT(*) AS pages, COUNT(*) FILTER (WHERE NOT valid) AS bad_pages FROM flat GROUP BY 1),
batches AS (
  SELECT database_id, run_date, COALESCE(SUM(pages), 0)::BIGINT AS pages, COALESCE(SUM(bad_pages), 0)::BIGINT AS bad_pages,
    COUNT(*) FILTER (WHERE bad) AS bad_lines
  FROM dated LEFT JOIN paged USING (response_id) GROUP BY 1, 2),
firsts AS (
  SELECT key, min(struct_pack(run_date, database_id)) AS b
  FROM flat JOIN dated USING (response_id) JOIN batches USING (database_id, run_date)
  WHERE valid AND created_at >= (SELECT b FROM bound) AND bad_pages + bad_lines = 0
    AND key NOT IN (SELECT key FROM loaded_keys WHERE key IS NOT NULL)
  GROUP BY key)
SELECT database_id, run_date, pages, bad_pages, bad_lines, bad_pages + bad_lines > 0 AS failed,
  (SELECT COUNT(*) FROM firsts WHERE b.run_date = batches.run_date AND b.database_id = batches.database_id) AS written
FROM batches"""


# Jobs of this module that run as (spark, data_dir) -> DataFrame.
JOBS = (
    "continued_question_loads",
    "strict_question_load",
)
