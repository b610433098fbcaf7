"""Stream sources and the runner shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from solvelog.sources.tables import table_path
from solvelog.storage import is_folder


# Keeps a stream's state on disk, without setting aside space for each of its many small parts.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state on disk, so it can outgrow the executors' memory."""
    before = {name: spark.conf.get(name, None) for name in DISK_STATE}
    for name, value in DISK_STATE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def stream_files(
    spark: SparkSession, folder: str, schema: StructType, pattern: str | None = None, max_files: int | None = None
) -> DataFrame:
    """A stream of the Parquet files landing in `folder` (optionally only names matching
    `pattern`), read with a fixed schema; each new file is read once."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """A stored table of data_dir read as a stream, be it one file or a folder of part files."""
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return stream_files(spark, path, schema, max_files=max_files)
    return stream_files(spark, data_dir, schema, f"{name}.parquet", max_files)


def run_batches(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
) -> StreamingQuery:
    """Start a foreachBatch query; with available_now it stops once the landed input is done."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
