"""Small file-system helpers over the Hadoop FileSystem of the session (works for any URI scheme)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path`; empty when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def rename_own(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder that this process created its final name, which must be free."""
    fs, p = _fs_path(spark, source)
    if fs.exists(_fs_path(spark, target)[1]) or not fs.rename(p, _fs_path(spark, target)[1]):
        raise FileExistsError(target)


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (scratch output only)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether a folder directly holds a file whose name does not start with '_' or '.'."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return False
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")):
            return True
    return False
