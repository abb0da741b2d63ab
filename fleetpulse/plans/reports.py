"""Reports over stored tables: tracks driven, trips, traffic speeds and the health of the location log.

Like the jobs in :mod:`fleetpulse.plans.batch`, each takes the Spark session
and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULT, FleetConfig
from fleetpulse.functions.time import micros_ntz, utc_hour
from fleetpulse.operators import journeys
from fleetpulse.operators.medians import exact_medians
from fleetpulse.operators.trajectory import OK, trajectory
from fleetpulse.plans.batch import messages_of, pings_of
from fleetpulse.sources import messages as msg
from fleetpulse.storage import new_run_dir, overwrite


def driven_tracks(spark: SparkSession, tables: str) -> DataFrame:
    return journeys.driven_tracks(pings_of(spark, tables))


def vehicle_trips(spark: SparkSession, tables: str) -> DataFrame:
    return journeys.vehicle_trips(pings_of(spark, tables))


def traffic_speeds(spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Median speed of each map cell of 0.01 degrees by hour of day, beside the cell's median at any hour.

    A speed belongs to the cell and hour where its leg ends.
    """
    cell = lambda degrees: F.floor(F.col(degrees) * 100.0).cast("long")
    speeds = trajectory(pings_of(spark, tables), cfg).filter(F.col("leg_status") == OK).select(
        cell("latitude").alias("cell_lat"), cell("longitude").alias("cell_lon"), F.hour("ts").alias("hour"), "speed_kmh", "taxi_id", "seq"
    )
    speeds = overwrite(speeds, new_run_dir(spark, "traffic_speeds"))
    place, ties = ["cell_lat", "cell_lon"], ["taxi_id", "seq"]
    counts = speeds.groupBy(*place, "hour").agg(F.count(F.lit(1)).alias("legs"), F.countDistinct("taxi_id").alias("taxis"))
    hourly = exact_medians(speeds, [*place, "hour"], "speed_kmh", ties, "median_kmh", cfg)
    usual = exact_medians(speeds, place, "speed_kmh", ties, "usual_kmh", cfg)
    return counts.join(hourly, [*place, "hour"]).join(usual, place).select(*place, "hour", "legs", "taxis", "median_kmh", "usual_kmh")


def log_health(messages: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per log partition and UTC hour: messages, rejects, repeats, and how late accepted messages came.

    A repeat has the key and value bytes of an earlier message anywhere in the
    log.  A delay is the log's time less the payload's, read as UTC.
    """
    late = (F.unix_micros("log_time") - micros_ntz(F.col("ts"))) / 1_000_000
    decoded = msg.decode_messages(messages).select("partition", "offset", utc_hour(F.col("log_time")).alias("hour"), "accepted", late.alias("delay"))
    decoded = overwrite(decoded, new_run_dir(messages.sparkSession, "log_health"))
    keys = ["partition", "hour"]
    counts = decoded.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(~F.col("accepted")).alias("rejected"), F.max("delay").alias("max_delay_s")
    )
    medians = exact_medians(decoded.filter("accepted"), keys, "delay", ["offset"], "median_delay_s", cfg)
    # All messages that have copies, less the first of each kind.
    copies = msg.messages_with_copies(messages)
    first = copies.groupBy("key", "value").agg(F.min(F.struct("timestamp", "partition", "offset")).alias("m")).select("m.*")
    counted = lambda df, n: df.select("partition", utc_hour(F.col("timestamp")).alias("hour"), F.lit(n).cast("long").alias("n"))
    repeats = counted(copies, 1).union(counted(first, -1)).groupBy(*keys).agg(F.sum("n").alias("repeats"))
    return counts.join(medians, keys, "left").join(repeats, keys, "left").select(
        *keys, "messages", "rejected", F.coalesce("repeats", F.lit(0)).alias("repeats"), "median_delay_s", "max_delay_s"
    )


def log_health_hourly(spark: SparkSession, tables: str) -> DataFrame:
    return log_health(messages_of(spark, tables))
