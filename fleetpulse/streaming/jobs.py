"""Structured Streaming jobs of the live monitor.

Every job checkpoints its progress and writes idempotently: micro-batch ``N``
always lands in ``batch_id=N`` folders, replaced on a rerun of that batch.
The trajectory and the serving views behind it are kept by
:class:`fleetpulse.streaming.live.LiveTrajectory`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.config import DEFAULT, FleetConfig
from fleetpulse.operators import views
from fleetpulse.operators.chunks import greatest_before, ranked
from fleetpulse.schemas import ENRICHED_COLUMNS, MESSAGES, PING_DELIVERIES, PINGS, TRACK_FILES
from fleetpulse.sinks.serving import RedisStore, TableStore, entry_changes
from fleetpulse.sources import messages as msg
from fleetpulse.sources import tracks
from fleetpulse.storage import complete_versions, exists, is_dir, new_run_dir, overwrite, version_path
from fleetpulse.streaming.live import LOG_ORDER, LiveTrajectory

# --- sources --------------------------------------------------------------------------


def table_stream(spark: SparkSession, folder: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files called ``name`` (a glob) that appear in ``folder``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def stored_table_stream(spark: SparkSession, tables: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the stored table ``name`` of a tables folder, whether it is one file or a folder of parts."""
    path = f"{tables}/{name}"
    if is_dir(spark, path):
        return table_stream(spark, path, "*.parquet", schema, max_files)
    return table_stream(spark, tables, name, schema, max_files)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str = DEFAULT.topic, max_offsets: int | None = None) -> DataFrame:
    """Subscribe to the location log from the earliest offset of every partition."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets)
    return reader.load()


def raw_messages(messages: DataFrame) -> DataFrame:
    """Log rows as text, nothing parsed or dropped: ``partition, offset, log_time, key_text, value_text``."""
    return messages.select(
        "partition",
        "offset",
        F.col("timestamp").alias("log_time"),
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"),
    )


# --- shared helpers -------------------------------------------------------------------


def _latest_before(spark: SparkSession, folder: str, batch_id: int, schema) -> DataFrame | None:
    versions = [v for v in complete_versions(spark, folder) if v < batch_id]
    if not versions:
        return None
    return spark.read.schema(schema).parquet(version_path(folder, versions[-1]))


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All ``batch_id=N`` folders of an append-only table, without the batch column."""
    if not exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).select(*[f.name for f in schema.fields])


def _start(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- live monitors ----------------------------------------------------------------------


def monitor_pings(
    stream: DataFrame, out: str, checkpoint: str, cfg: FleetConfig = DEFAULT, available_now: bool = True, with_feed: bool = True
) -> StreamingQuery:
    """Start the live monitor over a stream of typed pings; ``with_feed`` also keeps the speeding feed."""
    return _start(stream, LiveTrajectory(out, cfg, with_feed=with_feed), checkpoint, available_now)


def _ingest(batch: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Decode one micro-batch once, into ``locations`` (returned) and ``quarantine``."""
    decoded = overwrite(msg.decode_messages(batch), f"{out}/decoded/batch_id={batch_id}")
    overwrite(msg.rejected_messages(decoded), f"{out}/quarantine/batch_id={batch_id}")
    return overwrite(msg.accepted_locations(decoded), f"{out}/locations/batch_id={batch_id}")


def ingest_messages(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Decode the log continuously into ``locations`` and a ``quarantine``, once per message."""
    return _start(stream, lambda batch, batch_id: _ingest(batch, batch_id, out), checkpoint, available_now)


def log_trajectory(out: str, cfg: FleetConfig = DEFAULT, with_feed: bool = True) -> LiveTrajectory:
    """The live trajectory of log messages, each vehicle's ordered by ``(log_time, partition, offset)``."""
    return LiveTrajectory(out, cfg, LOG_ORDER, "seq.log_us", with_feed)


def _log_order() -> Column:
    return F.struct(F.unix_micros("log_time").alias("log_us"), "partition", "offset")


def monitor_messages(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    cfg: FleetConfig = DEFAULT,
    available_now: bool = True,
    store: RedisStore | TableStore | None = None,
) -> StreamingQuery:
    """The live monitor over the raw location log.

    Keeps the location and quarantine tables below ``out/ingest`` and the
    trajectory with its serving views below ``out``.  With ``store``, every
    batch also brings the key-value store up to date: it writes what the batch
    changed and takes away what late messages made wrong.  A batch that fails
    half-way writes the same again when it is repeated.
    """
    live = log_trajectory(out, cfg, with_feed=store is not None)

    def write(batch: DataFrame, batch_id: int) -> None:
        live(_ingest(batch, batch_id, f"{out}/ingest").withColumn("seq", _log_order()), batch_id)
        if store is not None:
            update_store(batch.sparkSession, live, store, batch_id)

    return _start(stream, write, checkpoint, available_now)


def update_store(spark: SparkSession, live: LiveTrajectory, store: RedisStore | TableStore, batch_id: int) -> None:
    """Turn the store's state before batch ``batch_id`` into the one after it."""
    before = live.last(spark, batch_id)
    notes = live.feed.changes(spark, before, batch_id)
    changes = entry_changes(live.summary(spark, batch_id), live.summary(spark, batch_id + 1), notes)
    store.apply(changes, live.feed.length(spark, batch_id), batch_id)


def watch_silences(stream: DataFrame, out: str, checkpoint: str, cfg: FleetConfig = DEFAULT, available_now: bool = True) -> StreamingQuery:
    """Follow the location log for :func:`silent_vehicles`, which can be asked after every batch."""
    live = log_trajectory(out, cfg, with_feed=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite(batch.agg(F.max("timestamp").alias("newest")), f"{out}/clock/batch_id={batch_id}")
        live(_ingest(batch, batch_id, f"{out}/ingest").withColumn("seq", _log_order()), batch_id)

    return _start(stream, write, checkpoint, available_now)


def silent_vehicles(spark: SparkSession, out: str, minutes: float = 30.0, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Silences of more than ``minutes`` up to now: since when and where, and when the vehicle reported again.

    ``resumed_at`` is null while a silence lasts; "now" is the newest log time
    of any message, readable or not.  Messages that come late from a slow
    partition take their place, so a silence that they disprove is gone.
    """
    live, limit = log_trajectory(out, cfg, with_feed=False), int(minutes * 60_000_000)
    clock = read_batches(spark, f"{out}/clock", spark.createDataFrame([], "newest timestamp, batch_id long").schema)
    now = clock.filter(F.col("batch_id") <= live.last(spark)).agg(F.unix_micros(F.max("newest"))).first()[0]
    time = lambda us, name: F.timestamp_micros(us).alias(name)
    ended = live.rows(spark, "enriched").filter(F.col("seq.log_us") - F.col("prev_seq.log_us") > limit).select(
        "taxi_id", time("prev_seq.log_us", "silent_since"), F.col("prev_longitude").alias("last_longitude"),
        F.col("prev_latitude").alias("last_latitude"), time("seq.log_us", "resumed_at"),
    )
    lasting = live.state(spark).filter(F.lit(now) - F.col("last_seq.log_us") > limit).select(
        "taxi_id", time("last_seq.log_us", "silent_since"), "last_longitude", "last_latitude", F.lit(None).cast("timestamp")
    )
    return ended.union(lasting)


def guard_replays(stream: DataFrame, out: str, checkpoint: str, cfg: FleetConfig = DEFAULT, available_now: bool = True) -> StreamingQuery:
    """Follow deliveries that can be late or repeated; the first delivery of a report is the one that counts.

    ``deliveries`` keeps each report's first delivery and their number, per batch.
    """
    live = LiveTrajectory(f"{out}/trajectory", cfg, with_feed=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        report = F.min_by(F.struct("ts", "longitude", "latitude"), F.col("delivery_id"))
        first = batch.groupBy("taxi_id", "seq").agg(
            report.alias("report"), F.min("delivery_id").alias("delivery_id"), F.count(F.lit(1)).alias("deliveries")
        )
        first = overwrite(first, f"{out}/deliveries/batch_id={batch_id}")
        live(first.select("taxi_id", "seq", "report.*"), batch_id)

    return _start(stream, write, checkpoint, available_now)


def guarded_reports(spark: SparkSession, out: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """One row per report that :func:`guard_replays` took in: its deliveries, whether it was late, and its leg."""
    schema = spark.createDataFrame([], "taxi_id string, seq long, delivery_id long, deliveries long").schema
    seen = read_batches(spark, f"{out}/deliveries", schema).groupBy("taxi_id", "seq")
    seen = seen.agg(F.min("delivery_id").alias("delivery_id"), F.sum("deliveries").alias("deliveries"))
    seen = greatest_before(overwrite(seen, f"{out}/reports"), ["taxi_id"], "delivery_id", F.col("seq"), "ahead", cfg)
    late = F.coalesce(F.col("ahead") > F.col("seq"), F.lit(False)).alias("late")
    legs = LiveTrajectory(f"{out}/trajectory", cfg).rows(spark, "enriched")
    return seen.join(legs, ["taxi_id", "seq"]).select(
        "taxi_id", "seq", "delivery_id", "deliveries", late, "prev_seq", "elapsed_s", "leg_km", "leg_status", "speed_kmh",
        "avg_speed_kmh", "total_km",
    )


def ingest_track_drops(stream: DataFrame, out: str, checkpoint: str, cfg: FleetConfig = DEFAULT, available_now: bool = True) -> StreamingQuery:
    """Ingest uploaded track files as they arrive, each file exactly once.

    Per batch: malformed lines replace ``track_rejects/batch_id=N``; accepted
    rows get ``seq`` continuing each vehicle's count from the newest complete
    ``counts`` version before ``N`` (ranked by upload time, path and line),
    replace ``pings/batch_id=N``, and the new counts become version ``N``.
    """
    counts_schema = "taxi_id string, rows long"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = overwrite(tracks.parse_lines(batch), f"{out}/lines/batch_id={batch_id}")
        overwrite(lines.filter(~F.col("accepted")).select("path", "line_no", "line"), f"{out}/track_rejects/batch_id={batch_id}")
        order = [F.col("modified_at"), F.col("path"), F.col("line_no")]
        ordered = ranked(lines.filter(F.col("accepted")), ["taxi_id"], order, name="_rank", cfg=cfg)
        prev = _latest_before(spark, f"{out}/counts", batch_id, counts_schema)
        if prev is None:
            prev = spark.createDataFrame([], counts_schema)
        based = ordered.join(prev, "taxi_id", "left")
        pings = based.select(
            "taxi_id",
            (F.coalesce(F.col("rows"), F.lit(0)) + F.col("_rank")).cast("long").alias("seq"),
            "ts",
            "longitude",
            "latitude",
            "path",
            "line_no",
        )
        stored = overwrite(pings, f"{out}/pings/batch_id={batch_id}")
        added = stored.groupBy("taxi_id").agg(F.count(F.lit(1)).alias("n"))
        new_counts = prev.join(added, "taxi_id", "full_outer").select(
            "taxi_id", (F.coalesce(F.col("rows"), F.lit(0)) + F.coalesce(F.col("n"), F.lit(0))).cast("long").alias("rows")
        )
        new_counts.write.mode("overwrite").parquet(version_path(f"{out}/counts", batch_id))

    return _start(stream, write, checkpoint, available_now)


# --- jobs over a folder of stored tables -------------------------------------------------


def _ping_monitor_run(spark: SparkSession, tables: str, name: str, with_feed: bool = False) -> LiveTrajectory:
    out = new_run_dir(spark, name)
    stream = stored_table_stream(spark, tables, "pings.parquet", PINGS)
    _run(monitor_pings(stream, f"{out}/views", f"{out}/checkpoint", with_feed=with_feed))
    return LiveTrajectory(f"{out}/views")


def stream_trajectory(spark: SparkSession, tables: str) -> DataFrame:
    return _ping_monitor_run(spark, tables, "stream_trajectory").rows(spark, "enriched").select(*ENRICHED_COLUMNS)


def stream_alerts(spark: SparkSession, tables: str) -> DataFrame:
    return _ping_monitor_run(spark, tables, "stream_alerts").rows(spark, "alerts")


def stream_notification_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The speeding feed after the last batch, newest first."""
    return _ping_monitor_run(spark, tables, "stream_notification_feed", with_feed=True).speeding_feed(spark)


def serving_sink(spark: SparkSession, tables: str) -> DataFrame:
    return _ping_monitor_run(spark, tables, "serving_sink").summary(spark)


def stream_latest_location(spark: SparkSession, tables: str) -> DataFrame:
    return _ping_monitor_run(spark, tables, "stream_latest_location").state(spark).select(
        "taxi_id",
        F.col("last_seq").alias("seq"),
        F.col("last_ts").alias("ts"),
        F.col("last_latitude").alias("latitude"),
        F.col("last_longitude").alias("longitude"),
    )


def stream_dashboard(spark: SparkSession, tables: str) -> DataFrame:
    return views.dashboard_from_summary(_ping_monitor_run(spark, tables, "stream_dashboard").summary(spark))


def stream_replay_guard(spark: SparkSession, tables: str) -> DataFrame:
    """Every delivered report once, with its leg, however late or often it came."""
    out = new_run_dir(spark, "stream_replay_guard")
    stream = stored_table_stream(spark, tables, "ping_deliveries.parquet", PING_DELIVERIES)
    _run(guard_replays(stream, f"{out}/views", f"{out}/checkpoint"))
    return guarded_reports(spark, f"{out}/views")


def stream_source(spark: SparkSession, tables: str) -> DataFrame:
    """Copy the whole log, every message as text, into a checkpointed table."""
    out = new_run_dir(spark, "stream_source")
    raw = raw_messages(stored_table_stream(spark, tables, "location_messages.parquet", MESSAGES))
    q = (
        raw.writeStream.format("parquet")
        .option("path", f"{out}/raw")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return spark.read.parquet(f"{out}/raw")


LOCATION_SCHEMA = (
    "partition int, offset long, log_time timestamp, taxi_id string, ts timestamp_ntz, longitude double, latitude double"
)


def stream_ingest_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    out = new_run_dir(spark, "stream_ingest_quarantine")
    stream = stored_table_stream(spark, tables, "location_messages.parquet", MESSAGES)
    _run(ingest_messages(stream, f"{out}/tables", f"{out}/checkpoint"))
    return read_batches(spark, f"{out}/tables/locations", spark.createDataFrame([], LOCATION_SCHEMA).schema)


def _log_monitor_run(spark: SparkSession, tables: str, name: str) -> LiveTrajectory:
    out = new_run_dir(spark, name)
    stream = stored_table_stream(spark, tables, "location_messages.parquet", MESSAGES)
    _run(monitor_messages(stream, f"{out}/views", f"{out}/checkpoint"))
    return log_trajectory(f"{out}/views")


def log_summary(live: LiveTrajectory, spark: SparkSession) -> DataFrame:
    """The per-vehicle summary of a log monitor, with the offset of each vehicle's last message."""
    summary = live.summary(spark)
    return summary.select(*(F.col("last_seq.offset").alias("last_offset") if c == "last_seq" else F.col(c) for c in summary.columns))


def stream_monitor(spark: SparkSession, tables: str) -> DataFrame:
    return log_summary(_log_monitor_run(spark, tables, "stream_monitor"), spark)


def log_legs(live: LiveTrajectory, spark: SparkSession) -> DataFrame:
    """One row per accepted message of a log monitor: its leg and the vehicle's message before it."""
    return live.rows(spark, "enriched").select(
        "seq.partition", "seq.offset", "taxi_id", F.col("prev_seq.partition").alias("prev_partition"),
        F.col("prev_seq.offset").alias("prev_offset"), "elapsed_s", "leg_km", "leg_status", "speed_kmh", "avg_speed_kmh",
        "total_km", "zone",
    )


def stream_monitor_cross_partition_order(spark: SparkSession, tables: str) -> DataFrame:
    """The trajectory of every vehicle from the log, whichever partitions its messages came on."""
    return log_legs(_log_monitor_run(spark, tables, "stream_monitor_cross_partition_order"), spark)


def stream_store_export(spark: SparkSession, tables: str) -> DataFrame:
    """The key-value store's entries after the last batch of the log, values also as numbers where they are any."""
    out = new_run_dir(spark, "stream_store_export")
    stream, store = stored_table_stream(spark, tables, "location_messages.parquet", MESSAGES), TableStore(f"{out}/store")
    _run(monitor_messages(stream, f"{out}/views", f"{out}/checkpoint", store=store))
    entries = store.entries(spark)
    worded = (F.col("store_key") == "taxi:notifications") | (F.col("field").eqNullSafe("timestamp") & F.col("store_key").startswith("taxi:location:"))
    return entries.withColumn("number", F.when(~worded, F.col("value").try_cast("double")))


def stream_silent_vehicles(spark: SparkSession, tables: str) -> DataFrame:
    """Every silence of a vehicle in the location log, those that still last included."""
    out = new_run_dir(spark, "stream_silent_vehicles")
    stream = stored_table_stream(spark, tables, "location_messages.parquet", MESSAGES)
    _run(watch_silences(stream, f"{out}/views", f"{out}/checkpoint"))
    return silent_vehicles(spark, f"{out}/views")


TRACK_PINGS_SCHEMA = (
    "taxi_id string, seq long, ts timestamp_ntz, longitude double, latitude double, path string, line_no long"
)


def stream_track_drops(spark: SparkSession, tables: str) -> DataFrame:
    out = new_run_dir(spark, "stream_track_drops")
    stream = stored_table_stream(spark, tables, "track_files.parquet", TRACK_FILES)
    _run(ingest_track_drops(stream, f"{out}/tables", f"{out}/checkpoint"))
    return read_batches(spark, f"{out}/tables/pings", spark.createDataFrame([], TRACK_PINGS_SCHEMA).schema)
