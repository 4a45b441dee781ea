"""Small file-system helpers over the session's Hadoop file system.

Used only for what DataFrame writers cannot express: checking whether a
table exists, listing partition folders, marking a batch as finished, and
swapping a rewritten partition into place. Replaced folders are moved aside
under the table's ``_replaced`` area, which readers ignore.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible sub-folders of ``path`` (none when it is missing)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def matching_dirs(spark: SparkSession, base: str, pattern: str) -> list[str]:
    """Folders below ``base`` that match a glob pattern, as paths relative to it."""
    fs, p, jvm = _fs(spark, base)
    if not fs.exists(p):
        return []
    root = fs.getFileStatus(p).getPath().toUri().getPath().rstrip("/")
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{base}/{pattern}"))
    paths = [status.getPath().toUri().getPath() for status in found if status.isDirectory()]
    return sorted(path[len(root) + 1:] for path in paths)


def make_dir(spark: SparkSession, path: str) -> None:
    fs, p, _ = _fs(spark, path)
    fs.mkdirs(p)


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``, creating the parent of ``dst``."""
    fs, s, jvm = _fs(spark, src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path`` (0 when it is missing)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())
