"""Reading the stored tables with their explicit schemas."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.schemas import MESSAGES, PINGS, TRACK_FILES


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_pings(spark: SparkSession, path: str) -> DataFrame:
    """The typed pings table stored as Parquet at ``path``."""
    return _typed(spark.read.parquet(path), PINGS)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A stored copy of the location log (the columns of Spark's Kafka source)."""
    return _typed(spark.read.parquet(path), MESSAGES)


def read_track_files(spark: SparkSession, path: str) -> DataFrame:
    """Uploaded track files stored as rows of ``path, modified_at, content``."""
    return _typed(spark.read.parquet(path), TRACK_FILES)


def read_track_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded track files straight from a folder tree, as ``path, modified_at, content``.

    Only names ending in ``.txt`` are read; ``path`` is relative to ``folder``.
    Spark's file sources plan no read for zero-byte files, so empty uploads
    (which hold no lines) do not appear here; the per-file report lists them
    only when files arrive as rows.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.txt")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return files_from_binary(raw, folder)


def files_from_binary(raw: DataFrame, folder: str) -> DataFrame:
    """Turn ``binaryFile`` rows into track-file rows with paths relative to ``folder``.

    ``binaryFile`` reports fully qualified paths (``file:/...``, ``hdfs://...``);
    everything up to and including the folder's own path is cut off.
    """
    tail = folder.rstrip("/").split(":", 1)[-1].lstrip("/")
    rel = F.regexp_replace(F.col("path"), "^.*?/" + re.escape(tail) + "/", "")
    return raw.select(
        rel.alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("content"),
    )
