"""Exact deduplication as a stream that remembers every text it has seen.

The stream's state is keyed by the text's SHA-256 and never expires; it lies on disk (RocksDB) and
holds the digest, the id of the document that stays, where its text lies (file and row), and how
many documents share it. New files only touch the digests they contain. A digest that comes up
again is a hit; hits are checked by their full bytes, so that two texts with one digest would still
be told apart. Texts are compared unchanged; of equal texts the document with the largest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from solvelog.llm.tables import run_folder, stored
from solvelog.sources.tables import read_table
from solvelog.streaming.common import run_batches, stream_table

#: Keeps the stream's state on disk, without setting aside space for each of its many small parts.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
SEEN = "digest string, kept struct<doc_id: bigint, file: string, row: bigint>, group_size bigint"


def with_digest(docs: DataFrame, digest: str = "sha2(text, 256)") -> DataFrame:
    """docs(doc_id, text) with null texts as empty ones, and the digest of each."""
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.expr("coalesce(text, '')").alias("text"), *_place(docs))
    return text.withColumn("digest", F.expr(digest))


def _place(docs: DataFrame) -> list:
    if not docs.isStreaming:
        return []
    return [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]


def start_dedup(stream: DataFrame, folder: str, available_now: bool = True, digest: str = "sha2(text, 256)") -> StreamingQuery:
    """Follow a file stream of documents. Every batch adds what changed in the state to
    `folder`/seen; a restart goes on from `folder`/checkpoint. A repeated batch adds the same rows
    again, which `seen_texts` merges."""
    spark = stream.sparkSession
    spark.createDataFrame([], SEEN).write.mode("append").parquet(f"{folder}/seen")
    state = with_digest(stream, digest).groupBy("digest").agg(
        F.max(F.struct("doc_id", "file", "row")).alias("kept"), F.count("*").alias("group_size")
    )
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        return run_batches(
            state,
            lambda changed, _: changed.write.mode("append").parquet(f"{folder}/seen"),
            f"{folder}/checkpoint",
            "update",
            available_now,
        )
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def seen_texts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per digest: the newest state. Sizes and kept ids only grow."""
    seen = spark.read.schema(SEEN).parquet(f"{folder}/seen")
    return seen.groupBy("digest").agg(F.max("kept").alias("kept"), F.max("group_size").alias("group_size"))


def duplicates(docs: DataFrame, seen: DataFrame, folder: str, digest: str = "sha2(text, 256)") -> DataFrame:
    """docs(doc_id, text) against the state -> (doc_id, digest, keep_id, group_size), a row per
    document.

    Missing texts equal empty ones. Repeated rows each count and share one keep_id. Documents without
    an id never stay beside one with an id. An empty table gives an empty result.
    """
    docs = with_digest(docs, digest)
    hits = docs.join(seen.where("group_size > 1").select("digest"), "digest", "left_semi")
    # One row per text and task goes on from here, however many copies there are.
    texts = hits.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    clashes = stored(texts.groupBy("digest").count().where("count > 1").select("digest"), folder, "clashes")
    kept = seen.select("digest", F.col("kept.doc_id").alias("keep_id"), "group_size")
    columns = ["doc_id", "digest", "keep_id", "group_size"]
    found = docs.select("doc_id", "digest").join(kept, "digest").select(columns)
    if clashes.isEmpty():
        return found
    apart = docs.join(texts.join(clashes, "digest", "left_semi"), ["digest", "text"]).select(columns)
    return found.join(clashes, "digest", "left_anti").select(columns).union(apart)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all documents with the same text."""
    folder = run_folder(spark, "exact_dedup")
    table = read_table(spark, data_dir, "documents").select("doc_id", "text")
    start_dedup(stream_table(spark, data_dir, "documents", table.schema), folder).awaitTermination()
    found = duplicates(table, seen_texts(spark, folder), folder)
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), F.col("digest").alias("text_sha256"))
