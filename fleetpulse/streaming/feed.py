"""The live speeding feed, kept in blocks of an hour so that a new entry rewrites only its own block.

Entries are counted from the oldest: one that comes in time goes to the end and moves none of those before it.  A
small index has each block's number of entries and the batch that wrote it last; positions follow from the sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULT, FleetConfig
from fleetpulse.functions.text import speeding_message
from fleetpulse.operators.chunks import ranked
from fleetpulse.storage import VersionRetention, delete_tree, overwrite, version_path

INDEX = "block timestamp_ntz, batch_id bigint, entries bigint"
EVENT = ["taxi_id", "seq", "ts", "speed_kmh"]


class LiveFeed:
    """Blocks below ``out/feed`` and their index below ``out/feed_index``; ``seq`` is the type of that column."""

    def __init__(self, out: str, cfg: FleetConfig = DEFAULT, seq: str = "bigint"):
        self.blocks, self.versions, self.cfg = f"{out}/feed", f"{out}/feed_index", cfg
        self.schema = f"taxi_id string, seq {seq}, ts timestamp_ntz, speed_kmh double, block timestamp_ntz, place bigint, batch_id bigint"
        self.retention = VersionRetention()

    def update(self, events: DataFrame, withdrawn: DataFrame | None, batch_id: int, last: int) -> None:
        """Write what batch ``batch_id`` changes: ``events`` are new, ``withdrawn`` stood there after batch ``last``."""
        spark, removed, working = events.sparkSession, None, f"{self.blocks}_working/batch_id={batch_id}"
        if withdrawn is not None:
            events, removed = events.join(withdrawn, EVENT, "left_anti"), withdrawn.join(events, EVENT, "left_anti")
        block = F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("block")
        entries, index = events.select(*EVENT, block), self.index(spark, last)
        touched = entries.select("block")
        if removed is not None:
            touched = touched.union(removed.select(block))
        touched = touched.distinct()
        if last >= 0:
            touched = overwrite(touched, f"{working}/touched")
            kept = self._entries(spark, index.join(touched, "block", "left_semi"))
            if removed is not None:
                kept = kept.join(removed, ["taxi_id", "seq"], "left_anti")
            entries = entries.unionByName(kept.select(*EVENT, "block"))
            entries = overwrite(entries, f"{working}/entries")
        order = [F.col("ts"), F.col("taxi_id").desc(), F.col("seq")]
        written = overwrite(ranked(entries, ["block"], order, "place", self.cfg), f"{self.blocks}/batch_id={batch_id}")
        counts = written.groupBy("block").agg(F.count("*").alias("entries"))
        counts = counts.select("block", F.lit(batch_id).cast("long").alias("batch_id"), "entries")
        target = version_path(self.versions, batch_id)
        index.select(*counts.columns).join(touched, "block", "left_anti").unionByName(counts).write.mode("overwrite").parquet(target)
        self.retention.wrote(spark, target)
        if last >= 0:
            delete_tree(spark, working)

    def index(self, spark: SparkSession, last: int) -> DataFrame:
        """After batch ``last``: each block's entries, the batch that wrote them, and how many older ones there are."""
        if last < 0:
            return spark.createDataFrame([], INDEX + ", older bigint")
        index = spark.read.schema(INDEX).parquet(version_path(self.versions, last))
        before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row for each hour
        return index.withColumn("older", F.coalesce(F.sum("entries").over(before), F.lit(0)))

    def _entries(self, spark: SparkSession, index: DataFrame) -> DataFrame:
        """Entries of the blocks of ``index``, each with its place from the oldest entry of the whole feed."""
        batches = [r[0] for r in index.select("batch_id").distinct().collect()]  # at most one for each block
        if not batches:
            return spark.createDataFrame([], self.schema)
        found = spark.read.schema(self.schema).parquet(self.blocks).where(F.col("batch_id").isin(batches))
        found = found.join(index.select("block", "batch_id", "older"), ["block", "batch_id"])
        return found.withColumn("place", F.col("place") + F.col("older"))

    def length(self, spark: SparkSession, last: int) -> int:
        """Number of entries after batch ``last``."""
        return self.index(spark, last).agg(F.sum("entries")).first()[0] or 0

    def read(self, spark: SparkSession, last: int) -> DataFrame:
        """The feed after batch ``last``, newest first and numbered from 1."""
        position = F.lit(self.length(spark, last) + 1) - F.col("place")
        found = self._entries(spark, self.index(spark, last))
        return found.select(position.alias("position"), *EVENT, speeding_message(F.col("taxi_id"), F.col("speed_kmh")).alias("message"))

    def changes(self, spark: SparkSession, before: int, last: int) -> DataFrame:
        """``place`` and ``message`` of all entries that may differ between batches ``before`` and ``last``."""
        same = ["block", "batch_id", "older"]
        moved = self.index(spark, last).join(self.index(spark, before), same, "left_anti")
        return self._entries(spark, moved).select("place", speeding_message(F.col("taxi_id"), F.col("speed_kmh")).alias("message"))
