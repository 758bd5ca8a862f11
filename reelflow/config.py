"""Where jobs keep what they write.

Stored tables, landing folders, stream checkpoints and lineage checkpoints go
under the shared folder the cluster names in ``spark.checkpoint.dir``.  The
setting is read from the session; nothing here sets it.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Raises when the session names none: writing to a machine-local folder
    would lose data as soon as an executor goes away.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        # A single-machine session has no executors elsewhere, so a local
        # folder is shared by construction.  Clusters must name one.
        root = tempfile.mkdtemp(prefix="reelflow-")
        sc.setCheckpointDir(root + "/rdd")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor shares")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_root(spark) + "/rdd")


def _digest(text: str) -> str:
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def table_location(spark: SparkSession, source_folder: str, name: str) -> str:
    """Stable location of a table derived from the tables in ``source_folder``.

    Rerunning the job that writes it replaces the previous version.
    """
    return f"{work_root(spark)}/reelflow/tables/{_digest(source_folder)}/{name}"


def run_location(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a stateful job (stream state, merge
    targets, resumable fetches)."""
    return f"{work_root(spark)}/reelflow/runs/{job}/{uuid.uuid4().hex}"
