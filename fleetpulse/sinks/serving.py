"""The key-value serving store the dashboard reads.

:func:`store_entries` renders every serving view as ``store_key, field,
value`` rows under the dashboard's key names; :func:`export_entries` writes
them to a Redis store.  A live monitor brings its store up to date with
:func:`entry_changes` after every batch.  Values are absolute, never
increments, so writing the same entries twice leaves the same store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.text import number_text
from fleetpulse.functions.time import format_ts
from fleetpulse.storage import VersionRetention, complete_versions, version_path

SPEED = "taxi:speed"
AVG_SPEED = "taxi:avgSpeed"
DISTANCE = "taxi:distance"
LOCATION = "taxi:location:"
DRIVING = "taxi:currently_driving"
SPEEDING_IDS = "taxi:speeding_ids"
VIOLATION_IDS = "taxi:area_violations_ids"
WARNING_IDS = "taxi:leaving_area_warning_ids"
SPEEDING_COUNT = "taxi:speeding_incidents"
VIOLATION_COUNT = "taxi:area_violations"
WARNING_COUNT = "taxi:leaving_area_warnings"
NOTIFICATIONS = "taxi:notifications"


ENTRY = "store_key string, field string, value string"


def _entry(key: Column, field: Column | None = None, value: Column | None = None) -> Column:
    null = F.lit(None).cast("string")
    return F.struct(key.alias("store_key"), (null if field is None else field).alias("field"), (null if value is None else value).alias("value"))


def vehicle_entries(v: Column) -> Column:
    """The array of a vehicle's store entries, from a struct that holds its row of the serving summary."""
    tid = v["taxi_id"]
    place = F.concat(F.lit(LOCATION), tid)
    number = lambda key, c: F.when(v[c].isNotNull(), _entry(F.lit(key), tid, number_text(v[c])))
    member = lambda key, c: F.when(v[c] > 0, _entry(F.lit(key), tid))
    return F.array_compact(F.array(
        number(SPEED, "latest_speed_kmh"), number(AVG_SPEED, "avg_speed_kmh"), number(DISTANCE, "total_km"),
        _entry(place, F.lit("latitude"), number_text(v["last_latitude"])),
        _entry(place, F.lit("longitude"), number_text(v["last_longitude"])),
        _entry(place, F.lit("timestamp"), format_ts(v["last_ts"])),
        _entry(F.lit(DRIVING), tid),
        member(SPEEDING_IDS, "speeding_legs"), member(VIOLATION_IDS, "violation_pings"), member(WARNING_IDS, "warning_pings"),
    ))


def counter_entries(summary: DataFrame) -> DataFrame:
    """The three alert counters of the whole fleet."""
    counted = {SPEEDING_COUNT: "speeding_legs", VIOLATION_COUNT: "violation_pings", WARNING_COUNT: "warning_pings"}
    totals = summary.agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("string").alias(c) for c in counted.values()))
    return totals.select(F.inline(F.array(*(_entry(F.lit(key), value=F.col(c)) for key, c in counted.items()))))


def store_entries(summary: DataFrame, feed: DataFrame) -> DataFrame:
    """All store entries from the per-vehicle summary and the notification feed."""
    vehicles = summary.select(F.inline(vehicle_entries(F.struct("*"))))
    notes = feed.select(F.inline(F.array(_entry(F.lit(NOTIFICATIONS), F.col("position").cast("string"), F.col("message")))))
    return vehicles.unionByName(counter_entries(summary)).unionByName(notes)


def entry_changes(before: DataFrame, after: DataFrame, notes: DataFrame) -> DataFrame:
    """Entries to write, and with ``removed`` those to take away, to turn one state of the store into the next.

    ``before`` and ``after`` are serving summaries; ``notes`` has the ``place`` and ``message`` of changed
    notifications.  Only vehicles whose summary changed are looked at.  The field of a notification is its place
    counted from the oldest, so new ones move no others.
    """
    old, new = before.select("taxi_id", F.struct("*").alias("old")), after.select("taxi_id", F.struct("*").alias("new"))
    changed = new.join(old, "taxi_id", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    entries = lambda c: F.when(F.col(c).isNotNull(), vehicle_entries(F.col(c))).otherwise(F.array().cast(f"array<struct<{ENTRY}>>"))
    changed = changed.select(entries("old").alias("old"), entries("new").alias("new"))
    name = lambda x: F.struct(x["store_key"], x["field"])
    gone = F.filter("old", lambda x: ~F.array_contains(F.transform("new", name), name(x)))
    written = changed.select(F.inline(F.array_except("new", "old"))).unionByName(counter_entries(after))
    written = written.unionByName(notes.select(F.lit(NOTIFICATIONS).alias("store_key"), F.col("place").cast("string").alias("field"), F.col("message").alias("value")))
    return written.withColumn("removed", F.lit(False)).unionByName(changed.select(F.inline(gone)).withColumn("removed", F.lit(True)))


class RedisStore:
    """A Redis server, written from the executors.

    ``connect`` makes a client with the methods of ``redis.Redis``, such as ``lambda: redis.Redis("store", 6379)``.
    The notification list has its newest entry first.  It is brought to its new length before its entries are set by
    their places from the end, so a retried task or a repeated batch completes what an earlier attempt left.
    """

    def __init__(self, connect: Callable[[], object], pipeline_size: int = 1000):
        self.connect, self.pipeline_size = connect, pipeline_size

    def apply(self, changes: DataFrame, notifications: int, batch_id: int) -> None:
        """Write ``changes`` (see :func:`entry_changes`); ``notifications`` is the new length of their list."""
        client, connect, size = self.connect(), self.connect, self.pipeline_size
        length = client.llen(NOTIFICATIONS)
        if notifications == 0:
            client.delete(NOTIFICATIONS)
        elif length > notifications:
            client.ltrim(NOTIFICATIONS, length - notifications, -1)
        for at in range(length, notifications, size):
            client.lpush(NOTIFICATIONS, *[""] * (min(at + size, notifications) - at))

        def write(rows) -> None:
            pipe = connect().pipeline(transaction=False)
            for number, row in enumerate(rows, 1):
                _send(pipe, *row)
                if number % size == 0:
                    pipe.execute()
            pipe.execute()

        changes.select("store_key", "field", "value", "removed").foreachPartition(write)


def _send(client, key: str, field: str | None, value: str | None, removed: bool) -> None:
    """One entry as a command: list place, counter, set member or hash field."""
    if key == NOTIFICATIONS:
        client.lset(key, -int(field), value)
    elif field is None:
        client.set(key, value)
    elif value is None:
        (client.srem if removed else client.sadd)(key, field)
    elif removed:
        client.hdel(key, field)
    else:
        client.hset(key, field, value)


class TableStore:
    """The store's entries as a versioned Parquet table below ``path``, one complete version for each batch."""

    def __init__(self, path: str):
        self.path, self.retention = path, VersionRetention()

    def apply(self, changes: DataFrame, notifications: int, batch_id: int) -> None:
        """Write the version of ``batch_id``; see :class:`RedisStore`."""
        spark = changes.sparkSession
        before = [v for v in complete_versions(spark, self.path) if v < batch_id]
        entries = changes.where("not removed").drop("removed")
        if before:
            old, new = spark.read.schema(ENTRY).parquet(version_path(self.path, before[-1])).alias("old"), changes.alias("new")
            same = (F.col("old.store_key") == F.col("new.store_key")) & F.col("old.field").eqNullSafe(F.col("new.field"))
            beyond = (F.col("store_key") == NOTIFICATIONS) & (F.col("field").try_cast("long") > notifications)
            entries = old.join(new, same, "left_anti").where(~F.coalesce(beyond, F.lit(False))).unionByName(entries)
        target = version_path(self.path, batch_id)
        entries.write.mode("overwrite").parquet(target)
        self.retention.wrote(spark, target)

    def entries(self, spark: SparkSession) -> DataFrame:
        """The newest version, as :func:`store_entries` gives it: notifications numbered from the newest."""
        versions = complete_versions(spark, self.path)
        if not versions:
            return spark.createDataFrame([], ENTRY)
        found, noted = spark.read.schema(ENTRY).parquet(version_path(self.path, versions[-1])), F.col("store_key") == NOTIFICATIONS
        length = found.where(noted).count()
        position = F.when(noted, (length + 1 - F.col("field").try_cast("long")).cast("string")).otherwise(F.col("field"))
        return found.withColumn("field", position)


def export_entries(entries: DataFrame, store: RedisStore | TableStore) -> None:
    """Write all of :func:`store_entries` to a store, whatever it held of them."""
    noted = F.col("store_key") == NOTIFICATIONS
    length = entries.where(noted).count()
    place = F.when(noted, (length + 1 - F.col("field").try_cast("long")).cast("string")).otherwise(F.col("field"))
    store.apply(entries.withColumn("field", place).withColumn("removed", F.lit(False)), length, 0)
