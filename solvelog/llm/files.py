"""Binary files written and read inside tasks, on the shared storage (a local or cluster path)."""

from __future__ import annotations

from pyarrow import fs


def shared_file(path: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a path or URI, and the path in it."""
    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))
    return fs.LocalFileSystem(), path


def create(path: str):
    """A new file for writing, with the folders above it."""
    system, inner = shared_file(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    return system.open_output_stream(inner, compression=None)


def open_random(path: str):
    """A file for reading at any place."""
    system, inner = shared_file(path)
    return system.open_input_file(inner)
