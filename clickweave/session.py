"""Where jobs keep their own files: the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Folders of intermediate rows that this process wrote.
_stored: list[str] = []


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh temporary folder is
    made and registered as the checkpoint folder; on a cluster the setting
    must be present, because executors on other machines have to see it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="clickweave-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared folder."""
    return f"{shared_dir(spark)}/clickweave/{label}-{uuid.uuid4().hex}"


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as parquet under the shared folder and read it back.

    This cuts the lineage with a single computation: later reads scan the
    stored columns, and a lost executor costs a re-read, not a re-run of the
    plan.  (``DataFrame.checkpoint`` would compute an uncached plan twice.)
    """
    path = fresh_dir(df.sparkSession, label)
    _stored.append(path)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def delete_stored(spark: SparkSession) -> None:
    """Delete what :func:`store` wrote in this process, once no DataFrame reads it any more."""
    while _stored:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_stored.pop())
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def matching_paths(spark: SparkSession, glob: str) -> list[str]:
    """The files and folders that match a glob, none if its folder is missing."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(glob)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return [status.getPath().toString() for status in found or []]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
