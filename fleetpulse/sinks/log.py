"""Publishing keyed messages to the location log.

A vehicle's messages must land on one log partition in ``seq`` order.  Two
targets are supported:

* :class:`KafkaLog` hands the messages to Spark's Kafka sink (needs the
  ``spark-sql-kafka`` package on the cluster); the broker assigns offsets.
* :class:`TableLog` keeps the log as a Parquet table partitioned by log
  partition, with offsets assigned by Spark: dense per partition and rising
  with ``seq`` within each vehicle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULT, FleetConfig
from fleetpulse.operators.chunks import CHUNK, ranked
from fleetpulse.storage import overwrite


def log_partition(key_col: str, partitions: int):
    """Deterministic log partition of a key."""
    return F.pmod(F.xxhash64(F.col(key_col)), F.lit(partitions)).cast("int")


def assign_offsets(
    messages: DataFrame, partitions: int, dense_seq: bool = False, cfg: FleetConfig = DEFAULT, numbered: bool = False
) -> DataFrame:
    """Add ``partition`` and ``offset`` to ``taxi_id, seq, key, value`` rows.

    ``offset`` is the message's position in its partition when vehicles are
    laid out one after another (by ``taxi_id``) and each vehicle's messages in
    ``seq`` order.  It is the vehicle's base (a running count over the small
    per-vehicle table) plus its rank within the vehicle, computed per chunk
    for busy vehicles.  ``dense_seq`` says that ``seq`` already runs 1..n, and
    ``numbered`` that the messages bring the ``_chunk`` and ``number`` of
    :func:`fleetpulse.operators.trajectory.number_pings`; neither ranks anew.
    """
    keys = ["taxi_id", CHUNK] if numbered else ["taxi_id"]
    parted = messages.withColumn("partition", log_partition("taxi_id", partitions))
    # Per-vehicle message counts do not depend on the ranks, so they come
    # straight from the messages (a partial aggregate).
    counts = parted.groupBy("partition", *keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("partition").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    vehicles = counts.count()
    if numbered:
        parted = parted.withColumnRenamed("number", "_r")
    elif dense_seq:
        parted = parted.withColumn("_r", F.col("seq"))
    else:
        parted = ranked(parted, ["taxi_id"], [F.col("seq")], name="_r", cfg=cfg)
    if vehicles <= cfg.max_broadcast_rows:
        bases = F.broadcast(bases)
    out = parted.join(bases, keys)
    return out.withColumn("offset", (F.col("_base") + F.col("_r") - 1).cast("long")).drop("_r", "_base")


@dataclass
class TableLog:
    """A location log kept as a Parquet table at ``path``."""

    path: str
    topic: str = DEFAULT.topic
    partitions: int = 8

    def publish(
        self, messages: DataFrame, dense_seq: bool = False, cfg: FleetConfig = DEFAULT, numbered: bool = False
    ) -> DataFrame:
        """Write every message, then return them with their partition and offset.

        The write is one Spark job that commits atomically; success is only
        reported after every task's output is committed.
        """
        placed = assign_offsets(messages, self.partitions, dense_seq, cfg, numbered)
        rows = placed.select(
            "taxi_id",
            "seq",
            "key",
            "value",
            F.lit(self.topic).alias("topic"),
            "partition",
            "offset",
            F.current_timestamp().alias("timestamp"),
            F.lit(1).alias("timestampType"),
        )
        stored = overwrite(rows, self.path)
        return stored.select("taxi_id", "seq", "key", "value", "partition", "offset")


@dataclass
class KafkaLog:
    """A Kafka topic reached through Spark's Kafka sink."""

    bootstrap_servers: str
    topic: str = DEFAULT.topic
    partitions: int = 8

    def publish(self, messages: DataFrame) -> DataFrame:
        """Send every message, each vehicle to one partition in ``seq`` order.

        Spark's Kafka writer flushes its producer before a task reports
        success, so the job only succeeds once every message is acknowledged.
        """
        placed = messages.withColumn("partition", log_partition("taxi_id", self.partitions))
        ordered = placed.repartition(self.partitions, "partition").sortWithinPartitions("taxi_id", "seq")
        (
            ordered.select("key", "value", "partition")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", self.bootstrap_servers)
            .option("kafka.enable.idempotence", "true")
            .option("topic", self.topic)
            .save()
        )
        return placed
