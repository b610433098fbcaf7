"""Study sessions from the fact stream: maximal runs of questions in which each next creation
time is less than thirty minutes after the previous one.

Sessions are found without ever sorting all events in one task. Time is cut into thirty-minute
slots; two events in the same slot are always less than thirty minutes apart, so a session never
breaks inside a slot. The stream keeps, per slot, the first and last time and the number of
rows (a map-side combined streaming aggregate). Sessions are then the runs of occupied slots in
which each slot's first time is less than thirty minutes after the previous slot's last time,
computed over the slot table, whose size is bounded by the calendar (48 slots per day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from solvelog.schemas import FACT_SCHEMA
from solvelog.session import workspace
from solvelog.sinks.snapshots import SnapshotTable
from solvelog.streaming.common import run_batches, stream_table

GAP_MINUTES = 30

SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("session_start", T.TimestampNTZType()),
        T.StructField("session_end", T.TimestampNTZType()),
        T.StructField("questions", T.LongType()),
    ]
)


def slot_summaries(facts: DataFrame) -> DataFrame:
    """(day, slot, first, last, rows) per thirty-minute slot of the wall-clock creation time."""
    t = F.col("created_at")
    slot = (F.hour(t) * F.lit(60 // GAP_MINUTES) + F.floor(F.minute(t) / F.lit(GAP_MINUTES))).cast("int")
    return (
        facts.where(t.isNotNull())
        .groupBy(F.to_date(t).alias("day"), slot.alias("slot"))
        .agg(F.min(t).alias("first"), F.max(t).alias("last"), F.count(F.lit(1)).alias("rows"))
    )


def sessions_from_slots(slots: DataFrame) -> DataFrame:
    """Merge occupied slots into sessions (the slot table is small: one row per occupied slot)."""
    gap = F.expr(f"INTERVAL {GAP_MINUTES} MINUTES")
    w = Window.orderBy("first")
    starts = slots.withColumn("_prev_last", F.lag("last").over(w)).withColumn(
        "_new", F.when(F.col("_prev_last").isNull() | (F.col("first") >= F.col("_prev_last") + gap), 1).otherwise(0)
    )
    numbered = starts.withColumn(
        "_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("_session").agg(
        F.min("first").alias("session_start"),
        (F.max("last") + gap).alias("session_end"),
        F.sum("rows").cast("bigint").alias("questions"),
    ).drop("_session")


def start_sessions(
    facts: DataFrame, result: SnapshotTable, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    def process(batch: DataFrame, batch_id: int) -> None:
        result.write(sessions_from_slots(batch), batch_id)

    return run_batches(slot_summaries(facts), process, checkpoint, "complete", available_now)


def study_sessions(facts: DataFrame) -> DataFrame:
    """The same sessions over a static fact table."""
    return sessions_from_slots(slot_summaries(facts))


def stream_session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study sessions over the whole fact stream."""
    root = workspace(spark, "stream_session_activity")
    result = SnapshotTable(spark, f"{root}/sessions", SESSIONS_SCHEMA)
    facts = stream_table(spark, data_dir, "question_facts", FACT_SCHEMA)
    start_sessions(facts, result, f"{root}/checkpoint").awaitTermination()
    return result.read()


STREAM_SESSION_ACTIVITY_SQL = """
WITH t AS (SELECT created_at FROM question_facts WHERE created_at IS NOT NULL),
g AS (SELECT created_at, CASE WHEN LAG(created_at) OVER (ORDER BY created_at) IS NULL
        OR created_at >= LAG(created_at) OVER (ORDER BY created_at) + INTERVAL 30 MINUTES THEN 1 ELSE 0 END AS s
      FROM t),
n AS (SELECT created_at, SUM(s) OVER (ORDER BY created_at RANGE UNBOUNDED PRECEDING) AS sid FROM g)
SELECT MIN(created_at) AS session_start, MAX(created_at) + INTERVAL 30 MINUTES AS session_end, COUNT(*) AS questions
FROM n GROUP BY sid
"""


# Jobs of this module that run as (spark, data_dir) -> DataFrame.
JOBS = (
    "stream_session_activity",
)
