"""File-system listing through Hadoop's FileSystem API.

Listing a folder is metadata work done once on the driver, so it goes
through the same Hadoop file system Spark uses for reads and writes; it
therefore works for local paths, HDFS and object stores alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    name: str
    path: str
    is_dir: bool
    size: int


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[Entry]:
    """Entries directly inside ``path``; an absent folder lists as empty."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return []
    out = []
    for status in fs.listStatus(hpath):
        p = status.getPath()
        out.append(Entry(p.getName(), p.toString(), bool(status.isDirectory()), int(status.getLen())))
    return sorted(out, key=lambda e: e.name)


def mkdirs(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents (no error if it exists)."""
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst``; True on success."""
    fs, src_path = _fs_and_path(spark, src)
    return bool(fs.rename(src_path, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (staging output only)."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern, in one listing call."""
    fs, hpath = _fs_and_path(spark, pattern)
    found = fs.globStatus(hpath)
    return sorted(s.getPath().toString() for s in found) if found is not None else []


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as listings give it."""
    fs, hpath = _fs_and_path(spark, path)
    return fs.makeQualified(hpath).toString()


def first_bytes(spark: SparkSession, path: str, n: int) -> bytes:
    """The first ``n`` bytes of a file, or all of a shorter one."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readNBytes(n))
    finally:
        stream.close()
