"""Where jobs keep their tables, checkpoints and versioned views.

Every job writes below a shared folder that all executors can reach: the
session's ``spark.checkpoint.dir``.  Nothing is written to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when none is configured."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        conf = sc.getConf().get("spark.checkpoint.dir", None)
        if conf:
            sc.setCheckpointDir(conf)
            d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/fleetpulse/{name}-{uuid.uuid4().hex[:12]}"


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None, compression: str | None = None) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return the table as read back.

    Reading back cuts the lineage, so later steps start from the stored rows
    rather than recomputing them, and a rerun replaces instead of appending.
    ``compression`` names a Parquet codec other than the session's.
    """
    writer = df.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # Without rows, a partitioned table has no file to take the columns from.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder (a table of part files) rather than a single file."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def complete_versions(spark: SparkSession, folder: str, prefix: str = "v=") -> list[int]:
    """Numbers of the versions below ``folder`` whose ``_SUCCESS`` marker is written."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(prefix):]))
    return sorted(out)


def delete_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder this process wrote earlier in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


class VersionRetention:
    """Keeps the newest ``keep`` versions that this writer itself wrote in this run.

    Versions written by earlier runs are never touched; readers use the
    newest complete version, and a rerun of batch ``N`` needs only versions
    below ``N`` that are still kept.
    """

    def __init__(self, keep: int = 3):
        self.keep = keep
        self.written: list[str] = []

    def wrote(self, spark: SparkSession, path: str) -> None:
        if path in self.written:
            return
        self.written.append(path)
        while len(self.written) > self.keep:
            delete_tree(spark, self.written.pop(0))


def version_path(folder: str, version: int, prefix: str = "v=") -> str:
    """Folder of one version of a versioned table."""
    return f"{folder}/{prefix}{version:012d}"
