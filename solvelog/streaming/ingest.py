"""Streaming ingest of landed API response lines into the staging table.

There is no date bound: a page created long before the newest loaded day is loaded too. Pages that
staging held before the stream started are never loaded again, and of several versions of a page the
newest counts (latest last_edited_time, then fetched_at).

What has been seen of each page is kept in the stream's own state on disk, keyed by page: its newest
version, and whether staging held it before. A batch thus looks up only its own pages. It appends the
pages that are new or have a newer version, and never reads or rewrites what earlier batches loaded;
readers skip the few rows that a later batch replaced. Rejected lines and pages pass through the same
state, which lets each through once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from solvelog.functions.pages import page_key
from solvelog.plans.loads import LANDED_FLAT_CTE, NEWEST, STAGING_SELECT, classified_rejects, classify_lines
from solvelog.schemas import RESPONSE_LINE_SCHEMA, STAGING_COLUMNS, STAGING_SCHEMA
from solvelog.session import workspace
from solvelog.sinks.rejects import REJECT_COLUMNS, REJECTS_SCHEMA
from solvelog.sinks.snapshots import SnapshotTable
from solvelog.sinks.staging import spread_by_day
from solvelog.streaming.common import run_batches, state_on_disk, stream_table

ADDED_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("replaces", T.BooleanType()), *STAGING_SCHEMA.fields]
)


class IngestedPages:
    """What the stream has loaded and rejected, in one folder with its checkpoint."""

    def __init__(self, spark: SparkSession, root: str):
        self.added = SnapshotTable(spark, f"{root}/staging", ADDED_SCHEMA, ("created_date",))
        self.rejected = SnapshotTable(spark, f"{root}/rejects", REJECTS_SCHEMA)
        self.checkpoint = f"{root}/checkpoint"

    def read(self) -> DataFrame:
        """The staging rows that the stream added: each page once, in its newest version."""
        rows = self.added.read_all()
        newer = rows.where("replaces").groupBy("key").agg(F.max("version").alias("since"))
        current = rows.join(newer, "key", "left").where("since is null or version = since")
        return current.select(*STAGING_COLUMNS)

    def rejects(self) -> DataFrame:
        return self.rejected.read_all().drop("version")

    def keep(self, changed: DataFrame, batch_id: int) -> None:
        """Store a batch; a repeated one is the same and is skipped."""
        changed = changed.persist()
        try:
            pages = changed.where("key is not null and not stored")
            self.added.write(spread_by_day(pages.select("key", "replaces", "page.*"), "key"), batch_id)
            self.rejected.write(changed.where("reject is not null").select("reject.*"), batch_id)
        finally:
            changed.unpersist()


def changed_pages(lines: DataFrame, earlier: DataFrame) -> DataFrame:
    """Streams of landed lines and of earlier staging rows -> in each batch, the pages and rejects that it
    brings: key, page, reject, stored (staging held it before), replaces (an earlier batch loaded it)."""
    now = F.current_timestamp()  # one value per batch, also when the batch is repeated
    page, reject = F.struct(*STAGING_COLUMNS), F.struct(*REJECT_COLUMNS)
    classified = classify_lines(lines).withColumn("key", page_key())
    rejects = classified_rejects(classified)
    order = T.StructType.fromDDL("last_edited_time string, fetched_at timestamp, response_id long, position int")
    nothing = {"page": STAGING_SCHEMA, "reject": REJECTS_SCHEMA, "version": order}

    def arrived(rows: DataFrame, **columns) -> DataFrame:
        missing = {name: F.lit(None).cast(kind) for name, kind in nothing.items()}
        found = {"key": F.lit(None).cast("string"), "reject_id": F.lit(None).cast("string"), **missing, **columns}
        return rows.select(*[column.alias(name) for name, column in found.items()])

    valid = classified.where("kind = 'page' and reject_reason is null")
    seen = arrived(valid, key=F.col("key"), page=page, version=F.struct(*NEWEST))
    seen = seen.union(arrived(rejects, reject_id=F.col("reject_id"), reject=reject))
    seen = seen.withColumn("stored", F.lit(False)).union(
        arrived(earlier.withColumn("key", page_key()).where("key is not null"), key=F.col("key")).withColumn("stored", F.lit(True))
    )
    newest = F.max_by(F.struct("page", "reject", "at"), F.struct("version", -F.unix_micros("at")))
    state = seen.withColumn("at", now).groupBy("key", "reject_id").agg(
        newest.alias("newest"), F.max("stored").alias("stored"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    # What came in this batch carries its time. Other times are only ever compared for being different.
    came_now = F.col("newest.at") == now
    before = (F.col("first") != now) | (F.col("last") != now)
    return state.where(came_now).select("key", "newest.page", "newest.reject", "stored", before.alias("replaces"))


def start_ingest(lines: DataFrame, earlier: DataFrame, pages: IngestedPages, available_now: bool = True) -> StreamingQuery:
    """Keep `pages` loaded from a stream of landed response lines. `earlier` is a stream of the staging rows
    from before; it must come whole in the first batch."""
    with state_on_disk(lines.sparkSession):
        return run_batches(changed_pages(lines, earlier), pages.keep, pages.checkpoint, "update", available_now)


def stream_question_ingest(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """The rows the stream added to staging: one per page key new to staging, its newest copy. With a
    lasting `home` folder, a later run reads only the lines landed since."""
    pages = IngestedPages(spark, home or workspace(spark, "stream_question_ingest"))
    lines = stream_table(spark, data_dir, "api_responses", RESPONSE_LINE_SCHEMA)
    earlier = stream_table(spark, data_dir, "loaded_questions", STAGING_SCHEMA)
    start_ingest(lines, earlier, pages).awaitTermination()
    return pages.read()


STREAM_QUESTION_INGEST_SQL = f"""WITH {LANDED_FLAT_CTE},
n AS (SELECT * FROM flat WHERE valid AND NOT EXISTS (SELECT 1 FROM loaded_keys l WHERE l.key = flat.key)),
w AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY key ORDER BY last_edited_time DESC, fetched_at DESC) AS rn FROM n)
SELECT {STAGING_SELECT} FROM w WHERE rn = 1"""


# Jobs of this module that run as (spark, data_dir) -> DataFrame.
JOBS = (
    "stream_question_ingest",
)
