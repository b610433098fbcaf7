"""Running totals per company tag and per difficulty kept current from the fact stream.

Each micro-batch is counted (a map-side combined aggregate) and merged into the totals as the
snapshot numbered after the batch, with null keys matched null-safely so the totals do not
depend on where batch boundaries fall. A replayed batch finds its snapshot complete and is
skipped, so every fact row is counted exactly once across stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from solvelog.constants import REPORT_CUTOFF
from solvelog.operators.filters import date_after
from solvelog.operators.rollups import count_by, count_by_tag
from solvelog.schemas import FACT_SCHEMA, STAGING_SCHEMA, totals_schema
from solvelog.session import workspace
from solvelog.sinks.totals import TotalsTable
from solvelog.sources.tables import read_totals
from solvelog.streaming.common import run_batches, stream_table


def company_delta(batch: DataFrame, cutoff: str = REPORT_CUTOFF) -> DataFrame:
    return count_by_tag(date_after(batch, cutoff), "company")


def difficulty_delta(batch: DataFrame, cutoff: str = REPORT_CUTOFF) -> DataFrame:
    return count_by(date_after(batch, cutoff), "difficulty")


def start_totals_stream(
    facts: DataFrame, totals: TotalsTable, delta_of: Callable[[DataFrame], DataFrame], available_now: bool = True
) -> StreamingQuery:
    """Keep `totals` (already seeded) current from the fact stream; the checkpoint lives in the
    totals folder so progress and snapshots always move together."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        totals.apply(delta_of(batch), batch_id + 1, null_safe=True)

    return run_batches(facts, apply, f"{totals.path}/_checkpoint", available_now=available_now)


def _stream_totals(spark: SparkSession, data_dir: str, stored: str, key: str, delta_of, job: str) -> DataFrame:
    totals = TotalsTable(spark, f"{workspace(spark, job)}/{stored}", key)
    totals.seed(read_totals(spark, data_dir, stored, key))
    facts = stream_table(spark, data_dir, "question_facts", FACT_SCHEMA)
    start_totals_stream(facts, totals, delta_of).awaitTermination()
    return totals.read()


def stream_company_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company totals after the whole fact stream has been counted into the stored totals."""
    return _stream_totals(spark, data_dir, "company_totals", "company", company_delta, "stream_company_totals")


def stream_difficulty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difficulty totals after the whole fact stream has been counted into the stored totals."""
    return _stream_totals(
        spark, data_dir, "difficulty_totals", "difficulty", difficulty_delta, "stream_difficulty_totals"
    )


def stream_status_totals(spark: SparkSession, data_dir: str, cutoff: str = REPORT_CUTOFF) -> DataFrame:
    """Loaded questions per status after the whole staging stream, counted from nothing."""
    totals = TotalsTable(spark, f"{workspace(spark, 'stream_status_totals')}/status_totals", "question_status")
    totals.seed(spark.createDataFrame([], totals_schema("question_status")))
    staging = stream_table(spark, data_dir, "loaded_questions", STAGING_SCHEMA)
    start_totals_stream(staging, totals, lambda batch: count_by(date_after(batch, cutoff), "question_status")).awaitTermination()
    return totals.read().withColumnRenamed("question_solved", "questions")


STREAM_STATUS_TOTALS_SQL = """
SELECT question_status, COUNT(question_status) AS questions FROM loaded_questions
WHERE CAST(created_at AS DATE) > DATE '2021-01-01' GROUP BY 1
"""

_NULL_SAFE_MERGE_SQL = """
WITH delta AS ({delta}),
t AS (SELECT {key} AS k, question_solved AS v, 1 AS in_t FROM {target}),
d AS (SELECT {key} AS k, question_solved AS v, 1 AS in_d FROM delta)
SELECT CASE WHEN in_t = 1 THEN t.k ELSE d.k END AS {key},
  CASE WHEN in_t = 1 AND in_d = 1 THEN t.v + d.v WHEN in_t = 1 THEN t.v ELSE d.v END AS question_solved
FROM t FULL JOIN d ON t.k IS NOT DISTINCT FROM d.k
"""

STREAM_COMPANY_TOTALS_SQL = _NULL_SAFE_MERGE_SQL.format(
    key="company",
    target="company_totals",
    delta="SELECT company, COUNT(company) AS question_solved FROM (SELECT unnest(company) AS company "
    "FROM question_facts WHERE CAST(created_at AS DATE) > DATE '2021-01-01') x GROUP BY 1",
)

STREAM_DIFFICULTY_TOTALS_SQL = _NULL_SAFE_MERGE_SQL.format(
    key="difficulty",
    target="difficulty_totals",
    delta="SELECT difficulty, COUNT(difficulty) AS question_solved FROM question_facts "
    "WHERE CAST(created_at AS DATE) > DATE '2021-01-01' GROUP BY 1",
)


# Jobs of this module that run as (spark, data_dir) -> DataFrame.
JOBS = (
    "stream_company_totals",
    "stream_difficulty_totals",
    "stream_status_totals",
)
