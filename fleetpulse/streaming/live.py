"""The live trajectory: what a batch run would return, kept current micro-batch by micro-batch.

Rows of micro-batch ``N`` land in ``batch_id=N`` folders and the per-vehicle
state in version ``v=N``, derived only from what batches below ``N`` left, so
a rerun of a batch writes the same again.  The state is written last and makes
the batch count; readers never see a batch half-written.

A report can arrive after later ones of its vehicle.  The vehicle's rows from
that place on are then computed anew with the batch pass, and ``rewrites``
notes the place: rows of older batches from there on no longer count.
Trajectory rows are stored by vehicle in a fixed number of buckets, so late and
repeated reports read the buckets of their vehicles only.  Speeds and sums that
follow from other columns are worked out on reading instead of being stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULT, FleetConfig
from fleetpulse.operators import alerts
from fleetpulse.operators.trajectory import DERIVED, EXACT, next_state, totals, trajectory, with_derived
from fleetpulse.schemas import PING_COLUMNS
from fleetpulse.storage import VersionRetention, complete_versions, delete_tree, exists, overwrite, version_path
from fleetpulse.streaming.feed import LiveFeed

#: A message's place in its vehicle's order.
LOG_ORDER = "struct<log_us:bigint,partition:int,offset:bigint>"
#: Codec of the live tables, which stay for good: alerts take under two thirds of the space that they do with the default.
CODEC = "zstd"


class LiveTrajectory:
    """``foreachBatch`` writer of the tables below ``out``: trajectory rows, alerts, state and, if wanted, the feed.

    ``seq`` is the type of the column that orders a vehicle's reports: a long,
    or a struct with ``position`` naming its leading field.  ``with_feed``
    also keeps the speeding feed current.
    """

    def __init__(
        self, out: str, cfg: FleetConfig = DEFAULT, seq: str = "bigint", position: str | None = None, with_feed: bool = True
    ):
        self.out, self.cfg, self.position = out, cfg, position
        self.feed = LiveFeed(out, cfg, seq) if with_feed else None
        self.retention = VersionRetention()
        self.working: list[str] = []
        sums = f"speed_samples bigint, speed_sum {EXACT}"
        self.schemas = {
            "enriched": f"taxi_id string, seq {seq}, ts timestamp_ntz, longitude double, latitude double, prev_seq {seq}, "
            "prev_ts timestamp_ntz, prev_longitude double, prev_latitude double, elapsed_s bigint, leg_km double, "
            f"leg_status string, {sums}, exact_km {EXACT}, center_km double, zone string, bucket int",
            "alerts": f"taxi_id string, seq {seq}, kind string, measure double, message string",
            "alert_log": f"label string, taxi_id string, seq {seq}, message string",
            "rewrites": f"taxi_id string, from_seq {seq}",
            "state": f"taxi_id string, last_seq {seq}, last_ts timestamp_ntz, last_longitude double, last_latitude double, "
            f"{sums}, total_km {EXACT}, latest_speed_kmh double, pings bigint, speeding_legs bigint, warning_pings bigint, "
            "violation_pings bigint",
        }

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Take in the reports (``taxi_id, seq, ts, longitude, latitude``) of one micro-batch."""
        spark, pings, state, withdrawn = batch.sparkSession, batch.select(*PING_COLUMNS), None, None
        last = self.last(spark, batch_id)
        if last >= 0:
            pings, state, withdrawn = self._with_state(pings, batch_id)
        # Without a state to join, the pass itself can lay its rows out as they are stored.
        bucket = self._bucket() if state is None else None
        rows = self._store_rows(trajectory(pings, self.cfg, state, self.position, bucket), batch_id)
        found = self._store(alerts.alert_messages(rows, self.cfg), "alerts", batch_id)
        self._store(alerts.labelled(found), "alert_log", batch_id)
        if self.feed is not None:
            self.feed.update(alerts.speeding_events(rows, self.cfg), withdrawn, batch_id, last)
        target = version_path(f"{self.out}/state", batch_id)
        next_state(rows, state, self.cfg).write.mode("overwrite").parquet(target)
        self.retention.wrote(spark, target)
        while self.working:
            delete_tree(spark, self.working.pop())

    def _store(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        return overwrite(df, f"{self.out}/{name}/batch_id={batch_id}", None, CODEC)

    def _hold(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Store a table that only this batch reads; it goes once the batch counts."""
        self.working.append(f"{self.out}/{name}/batch_id={batch_id}")
        return self._store(df, name, batch_id)

    def _bucket(self) -> Column:
        return F.pmod(F.hash("taxi_id"), F.lit(self.cfg.history_buckets))

    def _store_rows(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Trajectory rows in one folder for each bucket, sorted by vehicle; Spark splits a bucket that is too large."""
        if "bucket" not in rows.columns:
            rows = rows.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
            rows = rows.sortWithinPartitions("bucket", "taxi_id", "seq")
        stored = overwrite(rows.drop(*DERIVED), f"{self.out}/enriched/batch_id={batch_id}", ["bucket"], CODEC)
        return with_derived(stored).drop("bucket")

    def _with_state(self, pings: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame, DataFrame | None]:
        """Pings to compute, the state before them, and the speeding events that they replace."""
        state = self.state(pings.sparkSession, batch_id)
        last = state.select("taxi_id", "last_seq")
        if last.count() <= self.cfg.max_broadcast_rows:
            last = F.broadcast(last)
        reports = pings.filter(F.col("taxi_id").isNotNull()).dropDuplicates(["taxi_id", "seq"])
        earlier = F.coalesce(F.col("seq") <= F.col("last_seq"), F.lit(False))
        reports = self._hold(reports.join(last, "taxi_id", "left").select(*PING_COLUMNS, earlier.alias("earlier")), "reports", batch_id)
        pings = reports.filter(~F.col("earlier")).select(*PING_COLUMNS)
        earlier = reports.filter("earlier").select(*PING_COLUMNS)
        buckets = self._buckets_of(earlier)
        return self._with_late(pings, earlier, buckets, state, batch_id) if buckets else (pings, state, None)

    def _buckets_of(self, df: DataFrame) -> list[int]:
        return [r[0] for r in df.select(self._bucket()).distinct().collect()]

    def _with_late(
        self, pings: DataFrame, earlier: DataFrame, buckets: list[int], state: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame, DataFrame | None]:
        """The same for a batch with ``earlier`` reports, once replays are gone and late ones have taken their place."""
        spark, keys = pings.sparkSession, ["taxi_id", "seq"]
        known = self._written(spark, "enriched", self.last(spark, batch_id), buckets).select(*keys)
        late = self._hold(earlier.join(known, keys, "left_anti"), "late", batch_id)
        starts = self._store(late.groupBy("taxi_id").agg(F.min("seq").alias("from_seq")), "rewrites", batch_id)
        buckets = self._buckets_of(starts)
        if not buckets:
            return pings, state, None
        redone = self.rows(spark, "enriched", batch_id, buckets).join(starts, "taxi_id")
        before = self._hold(totals(redone.filter("seq < from_seq"), self.cfg), "resumed", batch_id)
        again = self._hold(redone.filter("seq >= from_seq").select(*PING_COLUMNS, "speed_kmh"), "again", batch_id)
        pings = self._hold(pings.unionByName(late).unionByName(again.select(*PING_COLUMNS)), "redone", batch_id)
        others = state.join(starts, "taxi_id", "left_anti")
        return pings, others.unionByName(before), alerts.speeding_events(again, self.cfg)

    def last(self, spark: SparkSession, before: int | None = None) -> int:
        """The newest complete batch (below ``before``), -1 if there is none."""
        return max((v for v in complete_versions(spark, f"{self.out}/state") if before is None or v < before), default=-1)

    def state(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Per-vehicle state after the newest batch (below ``before``)."""
        last = self.last(spark, before)
        if last < 0:
            return spark.createDataFrame([], self.schemas["state"])
        return spark.read.schema(self.schemas["state"]).parquet(version_path(f"{self.out}/state", last))

    def _written(self, spark: SparkSession, name: str, last: int, buckets: list[int] | None = None) -> DataFrame:
        """All that batches up to ``last`` wrote of a table, whether it still counts or not; rows of ``buckets`` only."""
        found = spark.read.schema(f"{self.schemas[name]}, batch_id bigint").parquet(f"{self.out}/{name}")
        found = found.filter(F.col("batch_id") <= last)
        return found if buckets is None else found.filter(F.col("bucket").isin(buckets))

    def rows(self, spark: SparkSession, name: str, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """Rows of table ``name`` that count after the newest batch (below ``before``); of ``buckets`` only, if given."""
        last, whole = self.last(spark, before), with_derived if name == "enriched" else lambda stored: stored
        if last < 0:
            return whole(spark.createDataFrame([], self.schemas[name]).drop("bucket"))
        rows = self._written(spark, name, last, buckets)
        if exists(spark, f"{self.out}/rewrites"):
            # Of a vehicle's rewrites, only those count from whose place on no later one has written again.
            since = Window.partitionBy("taxi_id").orderBy(F.col("batch_id").desc()).rowsBetween(Window.unboundedPreceding, -1)
            later = self._written(spark, "rewrites", last).withColumn("_least", F.min("from_seq").over(since))
            later = later.filter("_least is null or from_seq < _least").groupBy("taxi_id").agg(
                F.collect_list(F.struct("batch_id", "from_seq")).alias("_later")
            )
            replaced = F.exists("_later", lambda x: (x["batch_id"] > F.col("batch_id")) & (x["from_seq"] <= F.col("seq")))
            rows = rows.join(later, "taxi_id", "left").filter(~F.coalesce(replaced, F.lit(False))).drop("_later")
        return whole(rows.drop("batch_id", "bucket"))

    def speeding_feed(self, spark: SparkSession) -> DataFrame:
        """The speeding feed after the newest batch, newest entry first."""
        return self.feed.read(spark, self.last(spark))

    def summary(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The per-vehicle serving summary after the newest batch (below ``before``)."""
        return self.state(spark, before).select(
            "taxi_id", "pings", "last_seq", "last_ts", "last_latitude", "last_longitude", "latest_speed_kmh",
            F.when(F.col("speed_samples") > 0, F.col("speed_sum").cast("double") / F.col("speed_samples")).alias("avg_speed_kmh"),
            F.col("total_km").cast("double").alias("total_km"), "speeding_legs", "warning_pings", "violation_pings",
        )
