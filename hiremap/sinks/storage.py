"""Where jobs write, and the small file-system queries that incremental loads need.

Tables produced by jobs go under a shared folder taken from the session's
``spark.checkpoint.dir`` (the cluster-wide location every executor can reach), or
under an explicit root passed by the caller. Only a single-machine session
(``local`` master) without that setting gets a fresh folder of its own, since all of
its executors share one file system. Nothing here ever deletes data.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

WORK_SUBDIR = "hiremap"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from the session; when it is unset, a local-mode session gets a new folder
    (set as its checkpoint folder, so later jobs reuse it) and any other session
    raises, because a machine-local folder is not shared by a cluster's executors.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = sc.getConf().get("spark.checkpoint.dir", None)
        if not d and sc.master.startswith("local"):
            d = tempfile.mkdtemp(prefix="run-")
        if d:
            sc.setCheckpointDir(d)
            d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach"
        )
    return d.rstrip("/")


def work_root(spark: SparkSession, root: str | None = None) -> str:
    """Root folder for the tables a job writes: ``root`` if given, else under the checkpoint dir."""
    return (root or f"{checkpoint_root(spark)}/{WORK_SUBDIR}").rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def files_below(spark: SparkSession, path: str) -> list[str]:
    """Paths of all files in ``path`` and the folders below it."""
    fs, p = _fs(spark, path)
    found, names = fs.listFiles(p, True), []
    while found.hasNext():
        names.append(found.next().getPath().toString())
    return names
