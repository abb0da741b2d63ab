"""Writing jobs replace their tables, so running them twice leaves the same tables."""

from fleetpulse.plans import batch
from fleetpulse.plans.ingest import ingest_log
from fleetpulse.plans.monitor import run_monitor
from tests.helpers import assert_same


def test_batch_monitor_rerun_leaves_the_same_tables(spark, odd, scratch):
    pings = batch.pings_of(spark, odd)
    first = run_monitor(pings, scratch).toPandas()
    counts = {t: spark.read.parquet(f"{scratch}/{t}").count() for t in ("enriched", "alerts", "summary")}
    again = run_monitor(pings, scratch)
    assert_same(again, first)
    assert {t: spark.read.parquet(f"{scratch}/{t}").count() for t in counts} == counts
    assert counts["summary"] == batch.seen_taxis(spark, odd).count()


def test_log_ingest_rerun_leaves_the_same_tables(spark, odd, scratch):
    messages = batch.messages_of(spark, odd)
    first = ingest_log(messages, f"{scratch}/locations", f"{scratch}/quarantine").count()
    again = ingest_log(messages, f"{scratch}/locations", f"{scratch}/quarantine").count()
    assert first == again == spark.read.parquet(f"{scratch}/locations").count()
    assert spark.read.parquet(f"{scratch}/quarantine").count() == batch.message_rejects(spark, odd).count()


def test_visible_locations_can_show_violators(spark, odd):
    shown = batch.visible_locations(spark, odd, hide_violators=False).count()
    hidden = batch.visible_locations(spark, odd).count()
    assert shown == batch.seen_taxis(spark, odd).count()
    assert hidden == shown - batch.violating_taxis(spark, odd).count()
