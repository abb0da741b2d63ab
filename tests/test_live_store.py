"""Late and repeated reports: what a batch reads, the feed's blocks, and the key-value store that follows."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from fleetpulse.config import FleetConfig
from fleetpulse.operators import alerts, views
from fleetpulse.operators.trajectory import trajectory
from fleetpulse.sinks.serving import RedisStore, TableStore, export_entries, store_entries
from fleetpulse.sources.tables import read_pings
from fleetpulse.storage import new_run_dir, overwrite
from fleetpulse.streaming.jobs import update_store
from fleetpulse.streaming.live import LiveTrajectory
from tests.helpers import assert_same
from tests.redis_log import RedisLog, contents


@pytest.fixture(scope="module")
def pings(spark, odd):
    return read_pings(spark, f"{odd}/pings.parquet").dropDuplicates(["taxi_id", "seq"])


@pytest.mark.parametrize("kind", ["replay", "late"])
def test_one_earlier_report_reads_its_bucket_only(spark, pings, scratch, kind):
    taxi = pings.groupBy("taxi_id").count().orderBy(F.desc("count"), "taxi_id").first().taxi_id
    one = overwrite(pings.where((F.col("taxi_id") == taxi)).orderBy("seq").limit(5).orderBy(F.desc("seq")).limit(1), new_run_dir(spark, "one"))
    first = pings if kind == "replay" else pings.join(one, ["taxi_id", "seq"], "left_anti")
    live = LiveTrajectory(f"{scratch}/views")
    live(first, 0)
    bucket = one.select(live._bucket()).first()[0]
    spoilt = [f for f in glob.glob(f"{scratch}/views/enriched/batch_id=0/bucket=*/*.parquet") if f"bucket={bucket}/" not in f]
    assert len(spoilt) > 10
    for path in spoilt:  # a job that opened one of these would fail
        os.remove(os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc"))
        with open(path, "wb") as f:
            f.write(b"not a Parquet file")
    live(one, 1)
    assert_same(live.summary(spark), views.taxi_summary(trajectory(pings)).toPandas(), ["taxi_id"])


def test_a_new_entry_rewrites_only_its_block_of_the_feed(spark, scratch):
    rows = [("A", i, f"2024-01-01 {h:02d}:{m:02d}:00", 60.0 + i) for i, (h, m) in enumerate([(8, 0), (8, 30), (9, 0), (9, 5), (11, 0)])]
    events = spark.createDataFrame(rows, "taxi_id string, seq long, ts string, speed_kmh double").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    feed = LiveTrajectory(f"{scratch}/views").feed
    feed.update(events.where("seq != 3"), None, 0, -1)
    feed.update(events.where("seq = 3"), None, 1, 0)
    assert spark.read.parquet(f"{feed.blocks}/batch_id=1").count() == 2
    assert_same(feed.read(spark, 1), alerts.number_feed(events).toPandas(), ["position"])
    assert [r.place for r in feed.changes(spark, 0, 1).orderBy("place").collect()] == [3, 4, 5]
    # Once more with the first entry gone and the last one changed.
    changed = events.where("seq = 4").withColumn("speed_kmh", F.lit(99.0))
    feed.update(changed, events.where("seq in (0, 4)"), 2, 1)
    assert_same(feed.read(spark, 2), alerts.number_feed(events.where("seq in (1, 2, 3)").union(changed)).toPandas(), ["position"])


def test_store_follows_late_reports_repeated_batches_and_broken_writes(spark, pings, scratch):
    cfg = FleetConfig(chunk_rows=500)
    live, table = LiveTrajectory(f"{scratch}/views", cfg), TableStore(f"{scratch}/table")
    os.makedirs(f"{scratch}/redis")
    redis = RedisStore(lambda: RedisLog(f"{scratch}/redis"), pipeline_size=50)
    part = F.abs(F.hash("taxi_id", "seq")) % 3
    for batch_id in range(3):
        batch = pings.where((part == batch_id) | (F.col("seq") % 50 == 0))
        live(batch, batch_id)
        if batch_id == 1:
            with pytest.raises(Exception, match="made up for the test"):
                update_store(spark, live, RedisStore(lambda: RedisLog(f"{scratch}/redis", fail_after=40)), batch_id)
            live(batch, batch_id)
        for store in (redis, redis, table):
            update_store(spark, live, store, batch_id)
    traj = trajectory(pings)
    assert_same(live.summary(spark), views.taxi_summary(traj).toPandas(), ["taxi_id"])
    fresh = store_entries(live.summary(spark), alerts.notification_feed(traj))
    assert_same(table.entries(spark), fresh.toPandas(), ["store_key", "field"])
    os.makedirs(f"{scratch}/fresh")
    export_entries(fresh, RedisStore(lambda: RedisLog(f"{scratch}/fresh")))
    assert contents(f"{scratch}/redis") == contents(f"{scratch}/fresh")
