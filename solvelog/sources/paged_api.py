"""A Spark data source for the paged tracker API.

The API returns at most `page_size` pages per request and a cursor for the next request, so one
cursor chain is serial. Parallelism comes from time slices: (after, until] is cut into equal
slices per database, each slice is one input partition, and each task follows its own cursor
chain with a created-time filter (lo, hi]. Failed requests are retried a bounded number of
times, then the task fails (and Spark retries it elsewhere). Rows are the pages' JSON text;
`read_paged` parses them with the fixed page schema.

A client is any object with
    query(database_id, created_after, created_until, start_cursor, page_size) -> (status, body)
where body is the decoded JSON response ({"results": [...], "has_more": ..., "next_cursor": ...}).
The reader builds it on the executor from a picklable zero-argument factory.

This module depends only on the standard library and PySpark, so it is shipped to executors by
value and works without the package being installed there.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from solvelog.schemas import PAGE_DDL

PAGE_ROW_DDL = (
    "database_id string, slice_start string, slice_end string, request int, position int, "
    "fetched_at timestamp, page_json string"
)

ISO = "%Y-%m-%dT%H:%M:%S.%fZ"


class TimeSlice(InputPartition):
    def __init__(self, database_id: str, lo: str, hi: str):
        self.database_id = database_id
        self.lo = lo
        self.hi = hi


def time_slices(after: str, until: str, slices: int) -> list[tuple[str, str]]:
    """Cut (after, until] into `slices` contiguous intervals, as ISO-8601 UTC text bounds."""
    start = dt.datetime.fromisoformat(after.replace("Z", ""))
    end = dt.datetime.fromisoformat(until.replace("Z", ""))
    step = (end - start) / max(slices, 1)
    bounds = [start + step * i for i in range(slices)] + [end]
    return [(bounds[i].strftime(ISO)[:-4] + "Z", bounds[i + 1].strftime(ISO)[:-4] + "Z") for i in range(slices)]


class PagedApiReader(DataSourceReader):
    def __init__(self, factory: Callable[[], object], options: dict):
        self.factory = factory
        self.databases = [d for d in options.get("databases", "").split(",") if d]
        self.after = options["after"]
        self.until = options["until"]
        self.slices = int(options.get("slices", "8"))
        self.page_size = int(options.get("page_size", "100"))
        self.max_retries = int(options.get("max_retries", "5"))
        self.backoff = float(options.get("backoff_seconds", "1.0"))

    def partitions(self):
        return [
            TimeSlice(db, lo, hi)
            for db in self.databases
            for lo, hi in time_slices(self.after, self.until, self.slices)
        ]

    def _request(self, client, part: TimeSlice, cursor):
        for attempt in range(self.max_retries + 1):
            status, body = client.query(part.database_id, part.lo, part.hi, cursor, self.page_size)
            if status == 200 and isinstance(body, dict) and isinstance(body.get("results"), list):
                return body
            if attempt < self.max_retries:
                time.sleep(self.backoff * (2**attempt))
        raise RuntimeError(
            f"paged API kept failing for database {part.database_id} slice ({part.lo}, {part.hi}] "
            f"at cursor {cursor!r}: status {status}"
        )

    def read(self, partition: TimeSlice) -> Iterator[tuple]:
        client = self.factory()
        cursor, request = None, 0
        while True:
            body = self._request(client, partition, cursor)
            fetched_at = dt.datetime.now(dt.timezone.utc)
            for position, page in enumerate(body["results"]):
                yield (
                    partition.database_id, partition.lo, partition.hi, request, position, fetched_at, json.dumps(page)
                )
            if not body.get("has_more") or body.get("next_cursor") is None:
                return
            cursor, request = body["next_cursor"], request + 1


def _source_for(factory: Callable[[], object]) -> type:
    class PagedApiSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_api"

        def schema(self) -> str:
            return PAGE_ROW_DDL

        def reader(self, schema) -> DataSourceReader:
            return PagedApiReader(factory, self.options)

    return PagedApiSource


def read_paged(
    spark: SparkSession,
    factory: Callable[[], object],
    databases: list[str],
    after: str,
    until: str,
    slices: int = 8,
    page_size: int = 100,
    max_retries: int = 5,
    backoff_seconds: float = 1.0,
) -> DataFrame:
    """Pages created in (after, until] of every database, read in parallel time slices.

    Returns the page rows (id, created_time, last_edited_time, parent, properties, url) with
    database_id and fetched_at, the same shape as stored page rows.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(_source_for(factory))
    raw = (
        spark.read.format("paged_api")
        .option("databases", ",".join(databases))
        .option("after", after)
        .option("until", until)
        .option("slices", str(slices))
        .option("page_size", str(page_size))
        .option("max_retries", str(max_retries))
        .option("backoff_seconds", str(backoff_seconds))
        .load()
    )
    parsed = raw.withColumn("_p", F.from_json("page_json", PAGE_DDL))
    return parsed.select("_p.*", "database_id", "fetched_at", "request", "position")
