"""Link documents whose sets of word shingles are similar, and find the groups that links form.

Keys bring together the few documents that can be similar at all. Among these, an R-tree finds the
pairs to compare: the shingles of a document are hashed into 64 groups, and the counts per group are
its point. Two documents share at most the sum of the smaller counts; the corners of two boxes bound
that for everything in them. Pairs that pass are compared shingle by shingle, unless other links
already connect them. No link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvelog.llm.blocks import compare_blocks, linked_by_rare_keys
from solvelog.llm.shingles import keys_in_parts, shingle_sets
from solvelog.llm.tables import releasing, run_folder, stored
from solvelog.operators.graph import connected_components
from solvelog.sources.tables import read_table

GROUPS = 64
LEAF = 32


@dataclass
class Box:
    """A node of the tree: its points, their largest count per group, and the smallest set."""

    rows: np.ndarray
    top: np.ndarray
    least: int
    parts: tuple["Box", "Box"] | None = None


def build_tree(points: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> Box:
    """Halve the points along their widest side until a leaf is full."""
    inside = points[rows]
    box = Box(rows, inside.max(0), int(sizes[rows].min()))
    if len(rows) > LEAF:
        side = (box.top - inside.min(0)).argmax()
        order = rows[inside[:, side].argsort(kind="stable")]
        half = len(rows) // 2
        box.parts = build_tree(points, sizes, order[:half]), build_tree(points, sizes, order[half:])
    return box


class Groups:
    """Which rows are connected so far."""

    def __init__(self, count: int):
        self._up = list(range(count))

    def top(self, row: int) -> int:
        while self._up[row] != row:
            self._up[row] = self._up[self._up[row]]
            row = self._up[row]
        return row

    def join(self, a: int, b: int) -> None:
        self._up[self.top(a)] = self.top(b)


def similar_links(sets: list[np.ndarray], tiles: np.ndarray, similar: tuple[int, int]) -> list[tuple[int, int]]:
    """Links that connect all sets with |a & b| / |a | b| at or over `similar`, within the one tile
    there is or between two tiles."""
    part, whole = similar
    sizes = np.array([len(x) for x in sets])
    points = np.stack([np.bincount((x >> np.uint64(58)).astype(np.int64), minlength=GROUPS) for x in sets])
    groups, links = Groups(len(sets)), []
    trees = [build_tree(points, sizes, np.flatnonzero(tiles == tile)) for tile in np.unique(tiles)]
    open_pairs = [(trees[0], trees[-1])]
    while open_pairs:
        a, b = open_pairs.pop()
        # shared / (all - shared) >= part / whole
        if np.minimum(a.top, b.top).sum() * (part + whole) < part * (a.least + b.least):
            continue
        if a.parts and (len(a.rows) >= len(b.rows) or not b.parts):
            if a is b:
                one, two = a.parts
                open_pairs += [(one, two), (one, one), (two, two)]
            else:
                open_pairs += [(half, b) for half in a.parts]
        elif b.parts:
            open_pairs += [(a, half) for half in b.parts]
        else:
            bound = np.minimum(points[a.rows][:, None], points[b.rows][None]).sum(2)
            passed = bound * (part + whole) >= part * (sizes[a.rows][:, None] + sizes[b.rows][None])
            for i, j in zip(*np.nonzero(np.triu(passed, 1) if a is b else passed)):
                x, y = int(a.rows[i]), int(b.rows[j])
                if groups.top(x) == groups.top(y):
                    continue
                at = np.searchsorted(sets[y], sets[x])
                shared = np.count_nonzero(sets[y][np.minimum(at, len(sets[y]) - 1)] == sets[x])
                if shared * whole >= part * (len(sets[x]) + len(sets[y]) - shared):
                    groups.join(x, y)
                    links.append((x, y))
    return links


def near_groups(docs: DataFrame, folder: str, words: int = 5, similar: tuple[int, int] = (80, 100)) -> DataFrame:
    """docs(doc_id, text) -> (doc_id, component_id), a row per doc_id: the smallest id that links lead
    to, its own included.

    Documents link when shingles in common over all their shingles is at least `similar`. Texts
    without words link with nothing, not even each other. Rows without a doc_id are left out.
    Repeated rows count once; an id with several texts links with the neighbours of each.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    # Equal texts go through everything below as one.
    texts = docs.select("id", F.sha2("text", 256).alias("digest")).where(r"text rlike '[^\\x20\\x09-\\x0D]'")
    same = texts.groupBy("digest").agg(F.min("id").alias("first"))
    copies = texts.join(same, "digest").where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))

    def parts_of(texts: list[bytes | None]) -> list[list[tuple[np.ndarray, int]]]:
        return [keys_in_parts(x, similar) for x in shingle_sets(texts, words)]

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        sets = shingle_sets(table.column("content").to_pylist(), words)
        links = np.array(similar_links(sets, table.column("tile").to_numpy(), similar), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    content = docs.select("id", F.col("text").cast("binary").alias("content"))
    distinct = same.select(F.col("first").alias("id")).distinct()
    links = compare_blocks(content, linked_by_rare_keys(content, parts_of), distinct, folder, compare, "a long, b long")
    links = stored(links.union(copies), folder, "links")
    found = connected_components(spark, docs.select(F.col("id").alias("node")), links, f"{folder}/groups")
    return found.select(F.col("node").alias("doc_id"), F.col("component").alias("component_id"))


def shingle_counts(docs: DataFrame, words: int) -> DataFrame:
    """docs(doc_id, text) -> (doc_id, n_shingles): how many different shingles each text has."""

    @releasing
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sizes = [len(x) for x in shingle_sets(part.column(1).to_pylist(), words)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64())], ["doc_id", "n_shingles"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary"))
    return rows.mapInArrow(count, "doc_id long, n_shingles long")


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links between sets of four-word shingles that agree to 85 %."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    groups = near_groups(docs, run_folder(spark, "jaccard_join"), words=4, similar=(85, 100))
    return shingle_counts(docs, 4).join(groups, "doc_id")
