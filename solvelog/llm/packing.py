"""Pack tokenised documents into training windows with next to no padding.

Each task packs the documents of its own partition in blocks of bounded size, so no text moves
between machines and memory doesn't grow with the input. A block holds thousands of windows, far
more than it takes for its mix of lengths to settle. In a block:

1. Every full window of a long document stands alone; what is left over is shorter than a window.
2. Lengths are counted in steps of a 128th of a window. All combinations of up to three lengths
   that fill a window exactly are listed, and non-negative least squares finds how often to use
   each so that together they match the histogram of lengths.
3. The counts are rounded and the documents drawn.
4. The documents that remain are poured, cut where needed, into the gaps that rounding the lengths
   left, and then into new windows. The last one is cut into powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvelog.llm.tables import releasing, tokenizer_file
from solvelog.llm.tokens import text_encoder
from solvelog.sources.tables import read_table

WINDOW = 4096
END_ID = 2
STEPS = 128
#: A gap of fewer tokens is padded: a piece that short is of no use.
LEAST_PIECE = 16
BLOCK_TOKENS = 4_000_000
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=1)
def window_fills(steps: int = STEPS) -> np.ndarray:
    """Every combination of one to three lengths (0: none), longest first, that sums to `steps`."""
    return np.array(
        [
            (a, b, steps - a - b)
            for a in range(1, steps + 1)
            for b in range(0, min(a, steps - a) + 1)
            if steps - a - b <= b
        ]
    )


def least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """x >= 0 with the smallest |matrix x - target|, by the active-set method of Lawson and Hanson."""
    x = np.zeros(matrix.shape[1])
    free = np.zeros(matrix.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(target).max(initial=0)))
    for _ in range(3 * matrix.shape[0]):
        slope = matrix.T @ (target - matrix @ x)
        slope[free] = -np.inf
        enters = int(slope.argmax())
        if slope[enters] <= tolerance:
            break
        free[enters] = True
        while free.any():
            best = np.zeros_like(x)
            best[free] = np.linalg.lstsq(matrix[:, free], target, rcond=None)[0]
            if best[free].min() > 0:
                x = best
                break
            falls = free & (best <= 0)
            step = (x[falls] / np.maximum(x[falls] - best[falls], 1e-300)).min()
            x = x + step * (best - x)
            free &= x > tolerance
            x[~free] = 0
    return x


def pour(sizes: np.ndarray, spaces: np.ndarray) -> tuple[np.ndarray, ...]:
    """Lay items end to end over spaces, cutting items where a space ends. Returns for each piece
    its item, its start in the item, its length, its space and its start in the space."""
    item_ends, space_ends = np.cumsum(sizes), np.cumsum(spaces)
    total = min(item_ends[-1], space_ends[-1]) if len(sizes) and len(spaces) else 0
    cuts = np.unique(np.concatenate([[0, total], item_ends, space_ends]))
    cuts = cuts[cuts <= total]
    at, length = cuts[:-1], np.diff(cuts)
    item, space = np.searchsorted(item_ends, at, "right"), np.searchsorted(space_ends, at, "right")
    return item, at - (item_ends - sizes)[item], length, space, at - (space_ends - spaces)[space]


def lay_out(lengths: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Pieces for documents of these lengths (all over 0), as rows (document, start, length,
    sequence, offset). Each token is in one piece; sequences are numbered from 0."""
    lengths = np.asarray(lengths, np.int64)
    whole, rest = lengths // window, lengths % window
    owner = np.repeat(np.arange(len(lengths)), whole)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(whole) - whole, whole)
    zeros = np.zeros_like(owner)
    rows = [np.stack([owner, nth * window, zeros + window, np.arange(len(owner)), zeros], 1)]
    used = len(owner)

    step = -(-window // STEPS)
    short = np.flatnonzero(rest)
    stock: list[list[int]] = [[] for _ in range(STEPS + 1)]
    for document, steps in zip(short.tolist(), (-(-rest[short] // step)).tolist()):
        stock[steps].append(document)
    fills = window_fills()
    matrix = np.zeros((STEPS + 1, len(fills)))
    for part in fills.T:
        np.add.at(matrix, (part, np.arange(len(fills))), 1)
    matrix[0] = 0
    repeats = np.rint(least_squares(matrix, np.array([len(x) for x in stock], float))).astype(int)
    placed, gaps = [], []
    for k in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        parts = [p for p in fills[k].tolist() if p]
        for _ in range(repeats[k]):
            if any(len(stock[p]) < parts.count(p) for p in parts):
                break
            offset = 0
            for p in parts:
                document = stock[p].pop()
                placed.append((document, whole[document] * window, rest[document], used, offset))
                offset += rest[document]
            gaps.append((window - offset, used, offset))
            used += 1
    rows.append(np.array(placed, np.int64).reshape(-1, 5))

    left = np.array([document for documents in stock for document in documents], np.int64)  # shortest first
    spaces = np.array(sorted((g for g in gaps if g[0] >= LEAST_PIECE), reverse=True), np.int64).reshape(-1, 3)
    beyond = max(0, int(rest[left].sum() - spaces[:, 0].sum()))
    new = [window] * (beyond // window)
    last = beyond % window
    new += [window] if window - last < LEAST_PIECE else [1 << k for k in range(63, -1, -1) if last >> k & 1]
    extra = np.stack([np.array(new, np.int64), used + np.arange(len(new)), np.zeros(len(new), np.int64)], 1)
    spaces = np.concatenate([spaces, extra])
    item, start, length, space, offset = pour(rest[left], spaces[:, 0])
    document = left[item]
    into = [document, whole[document] * window + start, length, spaces[space, 1], spaces[space, 2] + offset]
    rows.append(np.stack(into, 1))
    return np.concatenate(rows)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = END_ID, window: int = WINDOW, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """docs(doc_id, text) -> one row per piece: its document, place in the document, ids, and place
    in its sequence.

    A null or empty text is a document of the end token alone. Repeated rows and rows without an id
    are packed like any other; further columns are ignored; an empty table gives no pieces.
    """

    @releasing
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer, end_id)
        first = TaskContext.get().partitionId() << 33
        names: list[int | None] = []
        ids: list[bytes] = []
        size = 0

        def block() -> Iterator[pa.RecordBatch]:
            nonlocal first, names, ids, size
            if not ids:
                return
            pieces = lay_out(np.array([len(x) for x in ids]) // 4, window)
            for at in range(0, len(pieces), 4096):
                document, start, length, sequence, offset = pieces[at : at + 4096].T
                cut = [ids[d][4 * s : 4 * (s + n)] for d, s, n in zip(document, start, length)]
                columns = [
                    pa.array([names[d] for d in document], pa.int64()), pa.array(start), pa.array(length),
                    pa.array(cut, pa.binary()), pa.array([len(ids[d]) // 4 for d in document], pa.int64()),
                    pa.array(sequence + first), pa.array(offset),
                ]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PIECES.split(", ")])
            first += int(pieces[:, 3].max()) + 1
            names, ids, size = [], [], 0

        for batch in batches:
            for name, found in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                names.append(name)
                ids.append(found)
                size += len(found) // 4
                if size >= block_tokens:
                    yield from block()
        yield from block()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 4,096 tokens; a row per piece, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
