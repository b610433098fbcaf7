"""The highest inner products of many query vectors with all vectors, exactly, from sorted lists.

For each dimension there is a list of the vectors, sorted by their value in it. A query reads the lists
from the end that suits the sign of its own value, one entry of each after the other, and never looks
anything up. What it has read of a vector, and the value where each list stands, bound that vector's
score from below and above. Once no other vector can come into the best ones, reading stops; until then it
goes on, at the latest to the lists' ends, where the bounds meet in the final scores.

Lists are kept per block of vectors. A block's lists serve thousands of queries at a time: how far they
have been read is the same for all, so the bounds are products of matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solvelog.llm.files import shared_file
from solvelog.llm.tables import releasing, run_folder
from solvelog.llm.vectors import matrix, of_one_width, whole_vectors
from solvelog.sources.tables import read_table

SCALE = 256
EVERY = 50
BEST = 5
#: Vectors that share sorted lists, and queries that read them together.
BLOCK, QUERIES = 16_384, 512
#: How much of each list is read before the bounds are first looked at; then four times as much, and so on.
FIRST_SHARE = 1 / 16
#: Products of a query and a vector for one task.
PAIRS = 20_000_000_000
FOUND = "query_id long, vec_id long, score long"


class SortedLists:
    """The lists of one block of vectors (rows of x), which should be in the order that decides ties."""

    def __init__(self, ids: np.ndarray, x: np.ndarray):
        self.ids = ids
        self.size = len(x)
        self._x = x
        self._order = np.argsort(x, axis=0, kind="stable")
        self._sorted = np.take_along_axis(x, self._order, 0)
        self._read: dict[int, tuple[np.ndarray, ...]] = {}

    def read(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The values that give each vector the least and the most score, once `depth` entries of every list are
        read: for queries' values above 0, then for those below."""
        if depth >= self.size:
            return self._x, self._x
        if depth not in self._read:
            smallest, largest = self._sorted[0], self._sorted[-1]
            from_top, from_bottom = self._sorted[self.size - depth], self._sorted[depth - 1]
            top, bottom = (np.zeros(self._x.shape, bool) for _ in range(2))
            np.put_along_axis(top, self._order[self.size - depth :], True, 0)
            np.put_along_axis(bottom, self._order[:depth], True, 0)
            # Values below 0 turn the order around: there, the largest value gives the least score.
            least = np.hstack([np.where(top, self._x, smallest), np.where(bottom, self._x, largest)])
            most = np.hstack([np.where(top, self._x, from_top), np.where(bottom, self._x, from_bottom)])
            self._read[depth] = least, most
        return self._read[depth]

    def best(self, query_ids: np.ndarray, queries: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
        """(query, vector, score) of each query's `count` highest scores, except with its own vector."""
        kind = self._exact_type(queries)
        signed = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(kind)
        own = query_ids[:, None] == self.ids if np.isin(query_ids, self.ids).any() else None
        open_, depth, found = np.arange(len(queries)), max(1, int(self.size * FIRST_SHARE)), []
        while len(open_):
            done = depth >= self.size
            least, most = self.read(depth)
            part = queries[open_].astype(kind) if done else signed[open_]
            low = part @ least.T.astype(kind)
            if own is not None:
                low[own[open_]] = -np.inf if low.dtype.kind == "f" else np.iinfo(np.int64).min
            wanted = min(count, self.size)
            bar = np.partition(low, self.size - wanted, axis=1)[:, self.size - wanted, None]
            if done:
                found.append(self._final(open_, low, bar, count, own))
                break
            high = part @ most.T.astype(kind)
            # Settled: nothing else can reach the bar, and what is above it has been read to the end.
            rivals = high >= bar
            if own is not None:
                rivals &= ~own[open_]
            settled = (rivals.sum(1) <= wanted) & ((high == low) | ~rivals).all(1)
            if settled.any():
                found.append(self._final(open_[settled], low[settled], bar[settled], count, own))
            open_, depth = open_[~settled], depth * 4
        query, vector, score = (np.concatenate(parts) for parts in zip(*found))
        return query_ids[query], self.ids[vector], score

    def _exact_type(self, queries: np.ndarray) -> type:
        """A type in which products and their sums are exact."""
        largest = int(np.abs(queries).max(initial=0)) * int(np.abs(self._x).max(initial=0)) * self._x.shape[1]
        return np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64

    def _final(self, queries, scores, bar, count, own) -> tuple[np.ndarray, ...]:
        keep = scores >= bar
        if own is not None:
            keep &= ~own[queries]
        row, vector = np.nonzero(keep)
        score = scores[row, vector].astype(np.int64)
        order = np.lexsort((vector, -score, row))
        row, vector, score = row[order], vector[order], score[order]
        nth = np.arange(len(row)) - np.searchsorted(row, row)
        return queries[row[nth < count]], vector[nth < count], score[nth < count]


def top_scores(vectors: DataFrame, queries: DataFrame, folder: str, count: int = BEST) -> DataFrame:
    """vectors(id, x) and queries(id, x), x being whole numbers -> each query's `count` highest inner products
    with vectors of another id: (query_id, rank, vec_id, score). Equal scores rank by the smaller id.

    Queries are stored in `folder`; each task reads them in parts, however many there are. Rows with no id are
    left out, repeated rows are answers of their own, and empty tables give an empty result.
    """
    spark = vectors.sparkSession
    vectors, width = of_one_width(vectors.where("id is not null"))
    queries = queries.where((F.size("x") == width) & F.col("id").isNotNull())
    queries.select("id", "x").write.parquet(f"{folder}/queries")
    pairs = vectors.count() * spark.read.parquet(f"{folder}/queries").count()
    if pairs > PAIRS:
        vectors = vectors.repartition(pairs // PAIRS + 1)

    @releasing
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = shared_file(f"{folder}/queries")
        stored = ds.dataset(path, filesystem=system, format="parquet")

        def of_block(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids = np.concatenate([part.column(0).to_numpy() for part in parts])
            order = np.argsort(ids, kind="stable")
            lists = SortedLists(ids[order], np.concatenate([matrix(part.column(1)) for part in parts])[order])
            for part in stored.to_batches(columns=["id", "x"], batch_size=QUERIES, batch_readahead=1, fragment_readahead=1):
                if part.num_rows:
                    columns = lists.best(part.column(0).to_numpy(), matrix(part.column(1)), count)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= BLOCK:
                yield from of_block(waiting)
                waiting, rows = [], 0
        if rows:
            yield from of_block(waiting)

    found = vectors.select("id", "x").mapInArrow(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"), SCALE)
    queries = vectors.where(F.col("id") % EVERY == 0)
    return top_scores(vectors, queries, run_folder(spark, "top_scores"))
