"""Session-level helpers: where jobs keep intermediate and stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and lineage cuts.

    The cluster names it in ``spark.checkpoint.dir``; when that is unset the SparkContext's own
    checkpoint folder is used, and failing that the SQL warehouse folder, which is also shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for one run of a job."""
    return f"{shared_root(spark)}/marquee/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` and MLlib at the shared folder if the context has none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/marquee/_checkpoints")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def input_version(spark: SparkSession, path: str) -> str:
    """Size and modification time of a file or folder: changes whenever the input is rewritten."""
    fs, hpath = _fs(spark, path)
    status = fs.getFileStatus(hpath)
    return f"{fs.getContentSummary(hpath).getLength()}-{status.getModificationTime()}"


_DONE = "_COMPLETED-"


def completed_build(spark: SparkSession, home: str) -> str | None:
    """The name of a finished build under ``home``, if any."""
    fs, hpath = _fs(spark, home)
    if not fs.exists(hpath):
        return None
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(_DONE):
            return name[len(_DONE):]
    return None


def mark_completed(spark: SparkSession, home: str, build: str) -> None:
    """Record that the build ``build`` under ``home`` is complete (readers only use completed builds)."""
    fs, _ = _fs(spark, home)
    jvm = spark.sparkContext._jvm
    fs.createNewFile(jvm.org.apache.hadoop.fs.Path(f"{home}/{_DONE}{build}"))
