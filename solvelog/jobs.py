"""Every named job, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from solvelog.plans import analytics, facts, history, loads, pages, refresh, responses, runs, staging, totals
from solvelog.streaming import counters, ingest, quarantine, sessions, windows

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    modules = [facts, staging, totals, pages, responses, loads, runs, refresh, analytics, history, counters, ingest, quarantine,
               windows, sessions]
    jobs: dict[str, Job] = {}
    for module in modules:
        for name in getattr(module, "JOBS", ()):
            jobs[name] = getattr(module, name)
    return jobs
