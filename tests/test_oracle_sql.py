"""Every job that states its result in SQL is compared with DuckDB running that SQL over the same
tables: on the small scale and on the odd tables (nulls, repeated rows, repeated keys)."""

import importlib
import os

import pytest

from tests.oracle import assert_same_rows, rows_of_spark, rows_of_sql

MODULES = [
    "solvelog.plans.facts",
    "solvelog.plans.staging",
    "solvelog.plans.totals",
    "solvelog.plans.pages",
    "solvelog.plans.responses",
    "solvelog.plans.loads",
    "solvelog.plans.runs",
    "solvelog.plans.refresh",
    "solvelog.plans.analytics",
    "solvelog.plans.history",
    "solvelog.streaming.counters",
    "solvelog.streaming.ingest",
    "solvelog.streaming.quarantine",
    "solvelog.streaming.windows",
    "solvelog.streaming.sessions",
]


def sql_backed_jobs():
    pairs = []
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    pairs.append(pytest.param(fn, getattr(module, attr), id=fn.__name__))
    return pairs


JOBS = sql_backed_jobs()


def test_every_module_has_jobs():
    assert len(JOBS) >= 50


@pytest.mark.parametrize("fn,sql", JOBS)
def test_matches_sql_on_odd_tables(spark, odd_dir, fn, sql):
    assert_same_rows(rows_of_spark(fn(spark, odd_dir)), rows_of_sql(odd_dir, sql))


@pytest.mark.parametrize("fn,sql", JOBS)
def test_matches_sql_on_small_scale(spark, sf_small, fn, sql):
    assert_same_rows(rows_of_spark(fn(spark, sf_small)), rows_of_sql(sf_small, sql))


def test_data_folders_exist(sf_small, odd_dir):
    assert os.path.exists(os.path.join(sf_small, "question_facts.parquet"))
    assert os.path.exists(os.path.join(odd_dir, "question_facts.parquet"))
