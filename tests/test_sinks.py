"""Log offsets, global ranking and the key-value export."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetpulse.config import FleetConfig
from fleetpulse.operators import alerts, views
from fleetpulse.operators.chunks import CHUNK, ranked
from fleetpulse.operators.trajectory import dedupe_pings, number_pings, trajectory
from fleetpulse.sinks.log import TableLog
from fleetpulse.sinks.serving import NOTIFICATIONS, RedisStore, TableStore, export_entries, store_entries
from fleetpulse.sources.messages import encode_messages
from fleetpulse.sources.tables import read_pings
from tests.redis_log import RedisLog, contents


def test_ranked_equals_row_number(spark, odd):
    pings = dedupe_pings(read_pings(spark, f"{odd}/pings.parquet")).withColumn("pos", F.col("seq"))
    exact = pings.withColumn("r", F.row_number().over(Window.partitionBy("taxi_id").orderBy("seq")))
    # Each range is a task and a stored file, so the ranges are small but not tiny.
    for cfg in (FleetConfig(), FleetConfig(chunk_rows=500)):
        got = ranked(pings, ["taxi_id"], [F.col("pos")], "r", cfg)
        assert got.join(exact, ["taxi_id", "seq", "r"], "left_anti").count() == 0
        assert got.count() == exact.count()


def test_feed_positions_are_a_global_order(spark, odd):
    traj = trajectory(read_pings(spark, f"{odd}/pings.parquet"))
    for cfg in (FleetConfig(), FleetConfig(chunk_rows=50)):
        feed = alerts.notification_feed(traj, cfg).orderBy("position").collect()
        assert [r.position for r in feed] == list(range(1, len(feed) + 1))
        keys = [(r.ts, r.taxi_id, r.seq) for r in feed]
        expected = sorted(keys, key=lambda k: k[2], reverse=True)
        expected = sorted(expected, key=lambda k: k[1])
        expected = sorted(expected, key=lambda k: k[0], reverse=True)
        assert keys == expected


def test_log_offsets_rise_with_seq_per_vehicle(spark, odd, scratch):
    msgs = encode_messages(dedupe_pings(read_pings(spark, f"{odd}/pings.parquet")))
    log = TableLog(f"{scratch}/log", partitions=4).publish(msgs, cfg=FleetConfig(chunk_rows=100))
    assert log.count() == msgs.count()
    assert log.groupBy("taxi_id").agg(F.countDistinct("partition").alias("p")).filter("p > 1").count() == 0
    w = Window.partitionBy("taxi_id").orderBy("seq")
    bad = log.withColumn("prev", F.lag("offset").over(w)).filter(F.col("offset") <= F.col("prev"))
    assert bad.count() == 0
    dense = log.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.count(F.lit(1)).alias("n"))
    assert dense.filter("lo <> 0 OR hi <> n - 1").count() == 0


def test_numbered_reports_get_the_offsets_that_ranked_messages_get(spark, odd, scratch):
    pings, columns = read_pings(spark, f"{odd}/pings.parquet"), ["taxi_id", "seq", "partition", "offset"]
    ranked_log = TableLog(f"{scratch}/ranked", partitions=4).publish(encode_messages(dedupe_pings(pings)))
    for rows in (2_000_000, 100):
        messages = encode_messages(number_pings(pings, FleetConfig(chunk_rows=rows)), CHUNK, "number")
        log = TableLog(f"{scratch}/numbered-{rows}", partitions=4).publish(messages, numbered=True)
        assert sorted(log.select(*columns).collect()) == sorted(ranked_log.select(*columns).collect())


def test_store_entries_and_export(spark, scratch):
    from tests.fixtures import trajectory_pings

    traj = trajectory(trajectory_pings(spark, with_replays=True))
    entries = store_entries(views.taxi_summary(traj), alerts.notification_feed(traj))
    got = {(r.store_key, r.field): r.value for r in entries.collect()}
    assert got[("taxi:speeding_incidents", None)] == "2"
    assert got[("taxi:area_violations", None)] == "4"
    assert got[("taxi:leaving_area_warnings", None)] == "2"
    assert ("taxi:area_violations_ids", "C") in got and ("taxi:speed", "B") not in got
    assert got[("taxi:location:C", "timestamp")] == "2024-01-01 08:00:05"
    assert float(got[("taxi:distance", "A")]) == traj.filter("taxi_id = 'A'").agg(F.max("total_km")).first()[0]
    for _ in range(2):
        export_entries(entries, RedisStore(lambda: RedisLog(scratch), pipeline_size=3))
    data = contents(scratch)
    assert data[NOTIFICATIONS] == [got[(NOTIFICATIONS, "1")], got[(NOTIFICATIONS, "2")]]
    assert data["taxi:currently_driving"] == {"A", "B", "C", "D"}
    assert data["taxi:speeding_incidents"] == "2"
    table = TableStore(f"{scratch}/store")
    assert table.entries(spark).count() == 0
    export_entries(entries, table)
    assert {(r.store_key, r.field): r.value for r in table.entries(spark).collect()} == got
