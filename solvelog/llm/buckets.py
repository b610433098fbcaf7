"""Find out which of very many hashes come up often, with little to send to other machines.

Most hashes come up once. They are counted in buckets, by 41 of their bits. A task sorts its buckets, so each is
told by its distance to the one before, and compresses them: that takes about three bytes a bucket instead of a
row. The frequent ones then become a bit map of fixed size. It lets a few others through, which costs time, not
correctness.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from solvelog.llm.tables import releasing

#: Size of the bit map, as a power of 2.
BITS = 26
#: Ranges of buckets that are added up apart from each other, as a power of 2; each has 2**32 buckets.
RANGES = 9
#: Hashes that a task sorts at once.
HASHES_AT_ONCE = 4_000_000
PACKED = "range int, buckets binary, counts binary"


def _squeezed(numbers: np.ndarray) -> bytes:
    """Small numbers have zeros in their upper bytes, which compress well side by side."""
    return zstandard.ZstdCompressor(level=1).compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _opened(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _packed(hashes: np.ndarray) -> pa.RecordBatch:
    found, counts = np.unique(hashes & np.uint64((1 << 32 + RANGES) - 1), return_counts=True)
    ranges, starts = np.unique(found >> np.uint64(32), return_index=True)
    parts = list(zip(starts.tolist(), [*starts[1:].tolist(), len(found)]))
    buckets = found.astype(np.uint32)
    columns = [
        pa.array(ranges.astype(np.int32)),
        pa.array([_squeezed(np.diff(buckets[a:b], prepend=np.uint32(0))) for a, b in parts], pa.binary()),
        pa.array([_squeezed(counts[a:b]) for a, b in parts], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["range", "buckets", "counts"])


def frequent_buckets(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], least: int) -> DataFrame:
    """(bucket, n) of all buckets in which at least `least` hashes of the rows fall; a bucket's number is the low
    32 bits of its hashes. `hashes_of` gives the hashes of a batch of rows in arrays of moderate size."""

    @releasing
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for hashes in hashes_of(batch):
                held.append(hashes)
                size += len(hashes)
                if size >= HASHES_AT_ONCE:
                    yield _packed(np.concatenate(held))
                    held, size = [], 0
        if size:
            yield _packed(np.concatenate(held))

    def add_up(table: pa.Table) -> pa.Table:
        buckets = np.concatenate([np.cumsum(_opened(x), dtype=np.uint32) for x in table.column("buckets").to_pylist()])
        counts = np.concatenate([_opened(x) for x in table.column("counts").to_pylist()])
        order = np.argsort(buckets, kind="stable")
        buckets = buckets[order]
        starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
        n = np.add.reduceat(counts[order], starts, dtype=np.int64)
        kept = n >= least
        return pa.table({"bucket": buckets[starts[kept]].view(np.int32), "n": n[kept]})

    return rows.mapInArrow(count, PACKED).groupBy("range").applyInArrow(add_up, "bucket int, n long")


def bit_map(hashes: DataFrame) -> np.ndarray:
    """A bit for the low bits of each hash. What comes to the driver is as large as the map at most."""
    place = F.col("hash").bitwiseAND(F.lit((1 << BITS) - 1))
    bits = hashes.select(F.shiftright(place, 6).alias("at"), F.expr("shiftleft(1L, cast(hash & 63 as int))").alias("bit"))
    found = bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    whole = np.zeros(1 << (BITS - 6), np.uint64)
    whole[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return whole


def in_map(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    places = hashes & np.uint64((1 << BITS) - 1)
    return bits[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1) == 1


def with_id_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose id is in ids(id), and a few others. No row moves to another machine for that."""
    bits = rows.sparkSession.sparkContext.broadcast(bit_map(ids.select(F.xxhash64("id").alias("hash"))))  # its size is fixed

    @F.pandas_udf(BooleanType())
    def among(hashes: pd.Series) -> pd.Series:
        return pd.Series(in_map(hashes.to_numpy().view(np.uint64), bits.value))

    return rows.where(among(F.xxhash64("id")))
