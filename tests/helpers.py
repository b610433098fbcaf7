"""Test scaffolding: scratch folders and splitting a table into several landed files."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq


def scratch() -> str:
    return tempfile.mkdtemp(prefix="solvelog-case-", dir=os.environ.get("TMPDIR", "/tmp"))


def split_table(src: str, folder: str, name: str, parts: int, sort_by: str | None = None) -> list[str]:
    """Write the rows of `src` as `parts` files name-000.parquet ... in `folder`; returns paths."""
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by(sort_by)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths
