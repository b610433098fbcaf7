"""Quarantine of bad input from the response stream: every undecodable status-200 line and every
invalid page goes to the rejects table once, with its reason and JSON. Each batch adds its rejects under
its own number, so a repeated one adds nothing and none reads what others added."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from solvelog.plans.loads import LANDED_FLAT_CTE, classify_lines, classified_rejects
from solvelog.schemas import RESPONSE_LINE_SCHEMA
from solvelog.session import workspace
from solvelog.sinks.rejects import REJECTS_SCHEMA
from solvelog.sinks.snapshots import SnapshotTable
from solvelog.streaming.common import run_batches, stream_table


def start_quarantine(
    lines: DataFrame, rejects: SnapshotTable, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    def process(batch: DataFrame, batch_id: int) -> None:
        rejects.write(classified_rejects(classify_lines(batch)), batch_id)

    return run_batches(lines, process, checkpoint, available_now=available_now)


def stream_rejects_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rejects of the response stream: (response_id, page_id, reject_reason)."""
    root = workspace(spark, "stream_rejects_quarantine")
    rejects = SnapshotTable(spark, f"{root}/rejects", REJECTS_SCHEMA)
    lines = stream_table(spark, data_dir, "api_responses", RESPONSE_LINE_SCHEMA)
    start_quarantine(lines, rejects, f"{root}/rejects_checkpoint").awaitTermination()
    return rejects.read_all().select("response_id", "page_id", "reject_reason")


STREAM_REJECTS_QUARANTINE_SQL = f"""WITH {LANDED_FLAT_CTE}
SELECT response_id, NULL::VARCHAR AS page_id, 'malformed_response' AS reject_reason FROM lines
WHERE status_code = 200 AND NOT COALESCE(json_type(doc) = 'OBJECT' AND json_type(doc, '$.results') = 'ARRAY', false)
UNION ALL
SELECT response_id, page_id, reject_reason FROM flat WHERE NOT valid"""


# Jobs of this module that run as (spark, data_dir) -> DataFrame.
JOBS = (
    "stream_rejects_quarantine",
)
