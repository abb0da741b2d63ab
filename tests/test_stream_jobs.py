"""Each streaming job over stored tables ends with what its batch counterpart returns."""

from pyspark.sql import functions as F

from fleetpulse.operators.chunks import ranked
from fleetpulse.plans import batch, ingest
from fleetpulse.schemas import ENRICHED_COLUMNS
from fleetpulse.sources import tracks
from fleetpulse.streaming import jobs
from tests.helpers import assert_same


def test_ping_stream_jobs_equal_batch(spark, odd):
    assert_same(jobs.stream_trajectory(spark, odd), batch.enriched_pings(spark, odd).select(*ENRICHED_COLUMNS).toPandas(), ["taxi_id", "seq"])
    assert_same(jobs.stream_alerts(spark, odd), batch.alert_messages(spark, odd).toPandas(), ["taxi_id", "seq", "kind"])
    assert_same(jobs.serving_sink(spark, odd), batch.taxi_summary(spark, odd).toPandas(), ["taxi_id"])
    assert_same(jobs.stream_latest_location(spark, odd), batch.latest_location(spark, odd).toPandas(), ["taxi_id"])
    assert_same(jobs.stream_dashboard(spark, odd), batch.dashboard_snapshot(spark, odd).toPandas())


def test_log_stream_jobs_equal_batch(spark, odd):
    source = jobs.stream_source(spark, odd)
    raw = batch.messages_of(spark, odd).select(
        "partition", "offset", F.col("timestamp").alias("log_time"), F.col("key").cast("string").alias("key_text"), F.col("value").cast("string").alias("value_text")
    )
    assert_same(source, raw.toPandas(), ["partition", "offset"])
    assert_same(jobs.stream_ingest_quarantine(spark, odd), ingest.ingest_location_log(spark, odd).toPandas(), ["partition", "offset"])


def test_track_stream_job_equals_batch(spark, odd):
    files = batch.track_files_of(spark, odd)
    merged = tracks.merge_tracks(files).join(files.select("path", "modified_at"), "path")
    expected = ranked(merged, ["taxi_id"], [F.col("modified_at"), F.col("path"), F.col("line_no")], "seq")
    got = jobs.stream_track_drops(spark, odd)
    assert_same(got, expected.select(*got.columns).toPandas(), ["taxi_id", "seq"])
