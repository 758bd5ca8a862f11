"""Versioned folders: replacing a table without deleting anything.

A table that is replaced as a whole lives at ``<path>/v=<number>-<id>/``; each
write makes a new version folder and nothing is ever removed, so a reader
never sees files vanish under it and a failed write leaves the previous
version intact.  The table's content is its newest committed version (one
whose ``_SUCCESS`` marker exists).  Expiring old versions is left to the
owner of the storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed(spark: SparkSession, path: str) -> bool:
    """Did a Spark write into ``path`` complete (``_SUCCESS`` present)?"""
    p, fs = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Sub-folder names of ``path`` starting with ``prefix``, sorted."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def next_name(spark: SparkSession, path: str, prefix: str) -> str:
    """A new sub-folder name that sorts after all that ``path`` holds.

    Names count up from the highest one there, so their order does not depend
    on any clock; the random end keeps simultaneous writers apart.
    """
    numbers = [int(name[len(prefix):].split("-")[0]) for name in children(spark, path, prefix)]
    return f"{prefix}{max(numbers, default=0) + 1:020d}-{uuid.uuid4().hex[:8]}"


def new_version(spark: SparkSession, path: str) -> str:
    """A fresh version folder of the table at ``path``."""
    return f"{path.rstrip('/')}/{next_name(spark, path, 'v=')}"


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest committed version folder of the table at ``path``."""
    for name in reversed(children(spark, path, "v=")):
        full = f"{path.rstrip('/')}/{name}"
        if committed(spark, full):
            return full
    return None


def first_committed(spark: SparkSession, path: str, prefix: str = "a=") -> str | None:
    """The oldest committed attempt folder under ``path``: the first attempt
    that finished is the one that counts; later ones are ignored."""
    for name in children(spark, path, prefix):
        full = f"{path.rstrip('/')}/{name}"
        if committed(spark, full):
            return full
    return None
