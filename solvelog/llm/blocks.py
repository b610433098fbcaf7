"""Bring rows that may be similar together, without ever listing the pairs within a group.

Rows that share a key are chained, not paired: n rows give n - 1 links. Connected rows form a block.
A large block is dealt into tiles, and each pair of tiles is compared in a task of its own, so no
task holds more than two tiles, whatever part of all rows a block has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solvelog.llm.buckets import bit_map, frequent_buckets, in_map, with_id_among
from solvelog.llm.tables import releasing, stored
from solvelog.operators.graph import connected_components

#: Most rows, and most bytes of content, in a tile.
TILE_ROWS = 1000
TILE_BYTES = 16_000_000
#: Keys that a task sorts at once before it sends them on.
KEYS_AT_ONCE = 1_000_000


def _chained(keys: np.ndarray, rows: np.ndarray, linked: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(rows), pa.array(linked)], ["key", "a", "b"])


def shared_keys(rows: DataFrame, keys_of: Callable[[list[bytes | None]], list[np.ndarray]]) -> np.ndarray:
    """A bit map of the keys that several rows(id, content) have. Most keys belong to one row alone, and these
    needn't be sent anywhere."""

    def hashes_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for at in range(0, batch.num_rows, 500):
            yield np.concatenate(keys_of(batch.column(1).slice(at, 500).to_pylist()))

    buckets = frequent_buckets(rows.where("id is not null"), hashes_of, 2)
    return bit_map(buckets.select(F.col("bucket").cast("long").alias("hash")))


def linked_by_keys(rows: DataFrame, keys_of: Callable[[list[bytes | None]], list[np.ndarray]]) -> DataFrame:
    """rows(id long, content) -> links(a, b) that connect all rows with a key in common.

    A task first chains its own rows and sends on one row per key, so a key that very many rows have
    costs each task one row."""
    shared = rows.sparkSession.sparkContext.broadcast(shared_keys(rows, keys_of))  # its size is fixed

    @releasing
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[np.ndarray] = []
        owners: list[np.ndarray] = []
        held = 0

        def chain() -> Iterator[pa.RecordBatch]:
            nonlocal keys, owners, held
            if not held:
                return
            key, owner = np.concatenate(keys), np.concatenate(owners)
            order = np.argsort(key, kind="stable")
            key, owner = key[order], owner[order]
            new = np.append(True, key[1:] != key[:-1])
            again = np.flatnonzero(~new)
            links = np.unique(np.stack([owner[again], owner[again - 1]], 1), axis=0)
            links = links[links[:, 0] != links[:, 1]]
            some = np.random.default_rng(0).integers(0, 1 << 63, len(links), np.uint64)  # links go anywhere
            yield _chained(some, links[:, 0], links[:, 1])
            firsts = np.flatnonzero(new)
            for at in range(0, len(firsts), 100_000):
                part = firsts[at : at + 100_000]
                yield _chained(key[part], owner[part], owner[part])
            keys, owners, held = [], [], 0

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = keys_of(part.column(1).to_pylist())
                key = np.concatenate(found)
                kept = in_map(key, shared.value)
                keys.append(key[kept])
                owners.append(np.repeat(part.column(0).to_numpy(), [len(x) for x in found])[kept])
                held += len(keys[-1])
                if held >= KEYS_AT_ONCE:
                    yield from chain()
        yield from chain()

    @releasing
    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_row = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            key, a, b = (batch.column(k).to_numpy() for k in range(3))
            before = np.append(a[0] if last_key != key[0] else last_row, a[:-1])
            same = np.append(last_key == key[0], key[1:] == key[:-1])
            links = np.concatenate([np.stack([a, b], 1), np.stack([a, before], 1)[same]])
            links = np.unique(links[links[:, 0] != links[:, 1]], axis=0)
            last_key, last_row = key[-1], a[-1]
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    sent = rows.where("id is not null").mapInArrow(first, "key long, a long, b long")
    return sent.repartition("key").sortWithinPartitions("key").mapInArrow(second, "a long, b long")


def linked_by_rare_keys(rows: DataFrame, parts_of: Callable[[list[bytes | None]], list[list[tuple[np.ndarray, int]]]]) -> DataFrame:
    """rows(id long, content) -> links(a, b) that connect all rows with a key in common, each row having left out
    as many of its commonest keys as it may.

    `parts_of` gives the keys of each content in parts, with the number that may be left out of each part. Rows
    that only share what many have, such as a common phrase, thus don't grow into one block."""

    def keys_of(contents: list[bytes | None]) -> list[np.ndarray]:
        return [np.concatenate([np.zeros(0, np.uint64), *(held for held, _ in parts)]) for parts in parts_of(contents)]

    several = rows.sparkSession.sparkContext.broadcast(shared_keys(rows, keys_of))  # its size is fixed

    @releasing
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                found = parts_of(some.column(1).to_pylist())
                parts = [(id, k, *part) for id, of in zip(some.column(0).to_pylist(), found) for k, part in enumerate(of)]
                if parts:
                    ids, numbers, held, spare = zip(*parts)
                    sizes = [len(x) for x in held]
                    columns = [np.concatenate(held).view(np.int64), np.repeat(np.array(ids, np.int64), sizes)]
                    columns += [np.repeat(np.array(x, np.int32), sizes) for x in (numbers, spare)]
                    kept = in_map(columns[0].view(np.uint64), several.value)
                    whole = pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in columns], ["key", "id", "part", "spare"])
                    yield from (whole.slice(k, 100_000) for k in range(0, whole.num_rows, 100_000))

    sent = rows.where("id is not null").mapInArrow(keys, "key long, id long, part int, spare int")
    shared = sent.withColumn("holders", F.count("*").over(Window.partitionBy("key"))).where("holders > 1")
    commonest = Window.partitionBy("id", "part").orderBy(F.desc("holders"), "key")
    rare = shared.withColumn("place", F.row_number().over(commonest)).where("place > spare")
    before = F.lag("id").over(Window.partitionBy("key").orderBy("id"))
    return rare.select(F.col("id").alias("a"), before.alias("b")).where("a != b")


def compare_blocks(
    rows: DataFrame,
    links: DataFrame,
    distinct: DataFrame | None,
    folder: str,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """rows(id, content binary) and links between them -> what `compare` finds among the rows whose id
    is in distinct(id), or all. Equal rows are compared once.

    `compare` gets the rows of one or two tiles (id, content, tile) and compares all rows of one tile,
    or those of one tile with those of the other."""
    spark = rows.sparkSession
    links = stored(links.distinct(), folder, "candidates")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b"))
    found = connected_components(spark, nodes, links, f"{folder}/blocks")
    of = found.select(F.col("node").alias("id"), F.col("component").alias("block"))
    if distinct is not None:
        of = of.join(distinct, "id", "left_semi")
    of = stored(of, folder, "block_of")
    members = stored(with_id_among(rows, of).join(of, "id").distinct(), folder, "members")
    sizes = members.groupBy("block").agg(F.count("*").alias("rows"), F.sum(F.octet_length("content")).alias("bytes"))
    tiles = F.ceil(F.greatest(F.col("rows") / TILE_ROWS, F.col("bytes") / TILE_BYTES)).cast("int")
    sizes = sizes.where("rows > 1").select("block", tiles.alias("tiles"))
    dealt = members.join(sizes, "block").withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
    low, high = F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")
    pairs = dealt.select("block", low, high, "id", "content", "tile")

    def run(table: pa.Table) -> pa.Table:
        return compare(table.select(["id", "content", "tile"]))

    # Tiles are small but take long to compare; a stated number of tasks keeps Spark from merging them.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = pairs.repartition(tasks, "block", "low", "high")
    return spread.groupBy("block", "low", "high").applyInArrow(run, schema)
