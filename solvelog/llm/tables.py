"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache, wraps

import pyarrow as pa
from pyspark.sql import DataFrame

from solvelog.session import checkpoint_root


def run_folder(spark, job: str) -> str:
    """A fresh folder for one run, on the storage that driver and executors share."""
    return f"{checkpoint_root(spark)}/solvelog/llm/{job}/{uuid.uuid4().hex}"


def stored(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a result and read it back: later steps don't repeat its work, and they survive the
    loss of any executor."""
    frame.write.parquet(f"{folder}/{name}")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/{name}")


@contextmanager
def few_rows_at_once(spark, rows: int) -> Iterator[None]:
    """Python tasks that run within this get so many rows at a time, for rows that take much memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


#: What `lasting` functions hold in this process.
_held: list = []


def lasting(make: Callable) -> Callable:
    """Keep what a function returns for the next tasks of the same worker process, until one has run that
    doesn't call it."""
    cached = lru_cache(maxsize=2)(make)
    _held.append(cached)
    return cached


def calls_so_far() -> list[int]:
    """How often each lasting function was called in this process."""
    return [cached.cache_info().hits + cached.cache_info().misses for cached in _held]


def free_spare_memory(calls_before: list[int]) -> None:
    """Drop what lasting functions hold unless they were called since, and give free memory back."""
    for cached, before, now in zip(_held, calls_before, calls_so_far()):
        if before == now:
            cached.cache_clear()  # also resets the calls
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def releasing(task: Callable[[Iterator], Iterator]):
    """Have spare memory given back after each task. Python workers outlive their tasks, and several of
    them share an executor's memory."""

    @wraps(task)
    def run(batches: Iterator) -> Iterator:
        calls = calls_so_far()
        yield from task(batches)
        free_spare_memory(calls)

    return run


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
