"""Streams equal their batch counterparts whatever the micro-batch split, restarts and replays."""

import os
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetpulse.config import FleetConfig
from fleetpulse.operators import alerts, views
from fleetpulse.operators.chunks import ranked
from fleetpulse.operators.trajectory import trajectory
from fleetpulse.schemas import ENRICHED_COLUMNS, MESSAGES, PING_DELIVERIES, PINGS, TRACK_FILES
from fleetpulse.sources import messages as msg
from fleetpulse.sources import tracks
from fleetpulse.sources.tables import read_messages, read_pings, read_track_files
from fleetpulse.streaming import jobs
from fleetpulse.streaming.live import LiveTrajectory
from tests.helpers import assert_same


def _drop_files(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order with rising modification times."""
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0) if parts > 1 else []
    edges = [None, *bounds, None]
    now = time.time() - 1000
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.filter(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col(order_col) <= edges[i + 1])
        tmp = f"{folder}/_tmp{i}"
        part.coalesce(1).write.mode("overwrite").parquet(tmp)
        name = [n for n in os.listdir(tmp) if n.endswith(".parquet")][0]
        target = f"{folder}/part-{i:03d}.parquet"
        os.replace(f"{tmp}/{name}", target)
        os.utime(target, (now + i, now + i))


def _ping_stream(spark, folder, max_files=1):
    return jobs.table_stream(spark, folder, "part-*.parquet", PINGS, max_files)


def _hold_back(landing, scratch, keep):
    """Move all but the first ``keep`` files away, and return a function that puts them back."""
    held = sorted(n for n in os.listdir(landing) if n.endswith(".parquet"))[keep:]
    for name in held:
        os.replace(f"{landing}/{name}", f"{scratch}/{name}")
    return lambda: [os.replace(f"{scratch}/{name}", f"{landing}/{name}") for name in held]


def test_ping_monitor_equals_batch_for_late_reports_restart_and_replays(spark, odd, scratch):
    pings = read_pings(spark, f"{odd}/pings.parquet")
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/views", f"{scratch}/ckpt"
    os.makedirs(landing)
    # Reports come in an order that has nothing to do with seq; copies can land in different batches.
    _drop_files(pings.withColumn("_o", F.abs(F.hash("seq", F.rand(7)) % 1000)), landing, 4, "_o")
    put_back = _hold_back(landing, scratch, 2)
    jobs._run(jobs.monitor_pings(_ping_stream(spark, landing), out, ckpt))
    put_back()
    tmp = f"{scratch}/_replay"
    pings.filter("seq % 7 = 0").coalesce(1).write.parquet(tmp)
    os.replace(f"{tmp}/" + [n for n in os.listdir(tmp) if n.endswith(".parquet")][0], f"{landing}/part-900.parquet")
    jobs._run(jobs.monitor_pings(_ping_stream(spark, landing), out, ckpt))

    batch, live = trajectory(pings).cache(), LiveTrajectory(out)
    assert live.rows(spark, "enriched").select(*ENRICHED_COLUMNS).exceptAll(batch.select(*ENRICHED_COLUMNS)).count() == 0
    assert live.rows(spark, "enriched").count() == batch.count()
    assert_same(live.summary(spark), views.taxi_summary(batch).toPandas(), ["taxi_id"])
    assert_same(live.rows(spark, "alerts"), alerts.alert_messages(batch).toPandas(), ["taxi_id", "seq", "kind"])
    assert_same(live.speeding_feed(spark), alerts.notification_feed(batch).toPandas(), ["position"])


def test_rerun_of_a_batch_writes_the_same(spark, scratch):
    from tests.fixtures import trajectory_pings

    pings = trajectory_pings(spark)
    live = LiveTrajectory(f"{scratch}/views")
    live(pings.filter("seq % 2 = 1"), 0)
    live(pings.filter("seq % 2 = 0"), 1)
    first = live.summary(spark).toPandas(), live.rows(spark, "enriched").toPandas()
    live(pings.filter("seq % 2 = 0"), 1)
    assert_same(live.summary(spark), first[0], ["taxi_id"])
    assert_same(live.rows(spark, "enriched"), first[1], ["taxi_id", "seq"])


def test_replay_guard_counts_the_first_delivery(spark, odd, scratch):
    deliveries = spark.read.parquet(f"{odd}/ping_deliveries.parquet")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _drop_files(deliveries, landing, 3, "delivery_id")
    stream = jobs.table_stream(spark, landing, "part-*.parquet", PING_DELIVERIES, 1)
    jobs._run(jobs.guard_replays(stream, f"{scratch}/out", f"{scratch}/ckpt"))
    ahead, first = {}, {}
    for r in deliveries.orderBy("delivery_id").collect():
        if (r.taxi_id, r.seq) in first:
            first[r.taxi_id, r.seq][1] += 1
            continue
        first[r.taxi_id, r.seq] = [r, 1, ahead.get(r.taxi_id, r.seq) > r.seq]
        ahead[r.taxi_id] = max(r.seq, ahead.get(r.taxi_id, r.seq))
    for cfg in (FleetConfig(), FleetConfig(chunk_rows=50)):
        got = {(r.taxi_id, r.seq): r for r in jobs.guarded_reports(spark, f"{scratch}/out", cfg).collect()}
        assert {k: (r.delivery_id, r.deliveries, r.late) for k, r in got.items()} == {
            k: (r.delivery_id, n, late) for k, (r, n, late) in first.items()
        }
    reports = spark.createDataFrame([tuple(r[c] for c in PINGS.names) for r, _, _ in first.values()], PINGS)
    expected = {(r.taxi_id, r.seq): (r.prev_seq, r.leg_status, r.total_km) for r in trajectory(reports).collect()}
    assert {k: (r.prev_seq, r.leg_status, r.total_km) for k, r in got.items()} == expected


def test_log_ingest_stream_equals_batch_and_resumes(spark, odd, scratch):
    messages = read_messages(spark, f"{odd}/location_messages.parquet")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _drop_files(messages, landing, 3, "offset")
    stream = jobs.table_stream(spark, landing, "part-*.parquet", MESSAGES, 1)
    jobs._run(jobs.ingest_messages(stream, f"{scratch}/out", f"{scratch}/ckpt"))
    jobs._run(jobs.ingest_messages(jobs.table_stream(spark, landing, "part-*.parquet", MESSAGES, 1), f"{scratch}/out", f"{scratch}/ckpt"))
    got = jobs.read_batches(spark, f"{scratch}/out/locations", spark.createDataFrame([], jobs.LOCATION_SCHEMA).schema)
    decoded = msg.decode_messages(messages)
    assert_same(got, msg.accepted_locations(decoded).toPandas(), ["partition", "offset"])
    quarantine = spark.read.parquet(f"{scratch}/out/quarantine")
    assert quarantine.count() == msg.rejected_messages(decoded).count()


def test_message_monitor_takes_every_message_in_its_place(spark, odd, scratch):
    messages = read_messages(spark, f"{odd}/location_messages.parquet")
    # Made up for the test: a valid message of the last second that the time format can name.
    value = '{"timestamp": "9999-12-31 23:59:59", "longitude": 116.4, "latitude": 39.9, "taxi_id": "0"}'
    last = messages.limit(1).withColumns({"value": F.encode(F.lit(value), "UTF-8"), "offset": F.lit(10**9).cast("long")})
    messages = messages.union(last)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    # Every partition is read at its own pace, so batches bring messages from before those already seen.
    pace = F.row_number().over(Window.partitionBy("partition").orderBy("offset")) * (F.col("partition") + 1)
    _drop_files(messages.withColumn("_o", pace), landing, 3, "_o")
    put_back = _hold_back(landing, scratch, 1)
    for _ in range(2):
        stream = jobs.table_stream(spark, landing, "part-*.parquet", MESSAGES, 1)
        jobs._run(jobs.monitor_messages(stream, f"{scratch}/views", f"{scratch}/ckpt"))
        put_back, _done = (lambda: None), put_back()
    live = jobs.log_trajectory(f"{scratch}/views")

    located = msg.accepted_locations(msg.decode_messages(messages))
    ordered = ranked(located, ["taxi_id"], [F.col("log_time"), F.col("partition"), F.col("offset")], "seq")
    traj = trajectory(ordered).join(ordered.select("taxi_id", "seq", "partition", "offset"), ["taxi_id", "seq"]).cache()
    got = jobs.log_legs(live, spark).select("partition", "offset", "leg_status", "leg_km", "avg_speed_kmh", "total_km", "zone")
    assert got.count() == traj.count()
    assert got.exceptAll(traj.select(*got.columns)).count() == 0
    offsets = traj.select("taxi_id", F.col("seq").alias("last_seq"), F.col("offset").alias("last_offset"))
    summary = jobs.log_summary(live, spark).drop("last_ts")
    assert_same(summary, views.taxi_summary(traj).join(offsets, ["taxi_id", "last_seq"]).select(*summary.columns).toPandas(), ["taxi_id"])


def test_track_drops_stream_equals_batch(spark, odd, scratch):
    files = read_track_files(spark, f"{odd}/track_files.parquet")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _drop_files(files.withColumn("_o", F.unix_micros("modified_at")), landing, 3, "_o")
    stream = jobs.table_stream(spark, landing, "part-*.parquet", TRACK_FILES, 1)
    jobs._run(jobs.ingest_track_drops(stream, f"{scratch}/out", f"{scratch}/ckpt"))
    got = jobs.read_batches(spark, f"{scratch}/out/pings", spark.createDataFrame([], jobs.TRACK_PINGS_SCHEMA).schema)
    merged = tracks.merge_tracks(files).join(files.select("path", "modified_at"), "path")
    exp = ranked(merged, ["taxi_id"], [F.col("modified_at"), F.col("path"), F.col("line_no")], "seq")
    assert_same(got, exp.select(*got.columns).toPandas(), ["taxi_id", "seq"])


def test_writer_keeps_only_its_newest_versions(spark, odd, scratch):
    from fleetpulse.storage import complete_versions

    pings = read_pings(spark, f"{odd}/pings.parquet")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _drop_files(pings, landing, 5, "seq")
    out = f"{scratch}/views"
    jobs._run(jobs.monitor_pings(_ping_stream(spark, landing), out, f"{scratch}/ckpt"))
    assert complete_versions(spark, f"{out}/state") == [2, 3, 4]
    assert_same(LiveTrajectory(out).summary(spark), views.taxi_summary(trajectory(pings)).toPandas(), ["taxi_id"])
