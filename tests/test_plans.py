"""What the jobs' plans promise: how often they read their input and remove repeated reports."""

import pytest

from fleetpulse.plans import batch, ingest, monitor
from fleetpulse.plans.batch import pings_of
from fleetpulse.sinks import log
from fleetpulse.storage import overwrite
from fleetpulse.streaming import jobs, live


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_visible_locations_reads_the_pings_once_and_joins_nothing(spark, odd):
    plan = _plan(batch.visible_locations(spark, odd))
    assert plan.count("FileScan") == 1 and "Join" not in plan and "SortAggregate" not in plan


def test_publishing_removes_repeated_reports_once(spark, odd, monkeypatch):
    plans = []

    def noted(df, *args):
        plans.append(_plan(df))
        return overwrite(df, *args)

    monkeypatch.setattr(ingest, "overwrite", noted)
    monkeypatch.setattr(log, "overwrite", noted)
    assert ingest.publish_messages(spark, odd).count() == pings_of(spark, odd).select("taxi_id", "seq").distinct().count()
    assert sum("pings.parquet" in plan for plan in plans) == 1


def test_publishing_shuffles_and_stages_typed_rows_not_their_messages(spark, odd, monkeypatch):
    written = []

    def noted(df, *args):
        written.append((df.columns, _plan(df)))
        return overwrite(df, *args)

    monkeypatch.setattr(ingest, "overwrite", noted)
    monkeypatch.setattr(log, "overwrite", noted)
    ingest.publish_messages(spark, odd)
    assert ["value" in columns for columns, _ in written] == [False, True]
    assert written[0][1].count("Exchange hashpartitioning") == 1
    assert "to_json" not in written[0][1]


def test_each_round_reads_only_its_own_pings(spark, odd, scratch, monkeypatch):
    plans, trajectory = [], monitor.trajectory
    monkeypatch.setattr(monitor, "trajectory", lambda part, *args: (plans.append(_plan(part)), trajectory(part, *args))[1])
    pings = pings_of(spark, odd)
    monitor.enrich_in_rounds(pings, monitor.seq_bounds(pings, 3), f"{scratch}/rounds")
    assert len(plans) == 3 and all("PartitionFilters: [isnotnull(round" in plan for plan in plans)


@pytest.mark.parametrize("job", [jobs.stream_trajectory, jobs.stream_alerts])
def test_a_first_batch_is_shuffled_once_on_its_way_into_the_buckets(spark, odd, monkeypatch, job):
    plans = []

    def noted(df, path, *args):
        if "/enriched/" in path:
            plans.append(_plan(df))
        return overwrite(df, path, *args)

    monkeypatch.setattr(live, "overwrite", noted)
    job(spark, odd)
    assert [plan.count("Exchange") for plan in plans] == [1]


@pytest.mark.parametrize("job", [batch.plausible_speeds, batch.speed, batch.rejected_legs, batch.speeding_events])
def test_filters_by_speed_work_out_each_distance_once(spark, odd, job):
    assert not [line for line in _plan(job(spark, odd)).splitlines() if "Filter" in line and "ATAN2" in line]


def test_live_rows_are_stored_without_what_follows_from_other_columns(spark, odd, monkeypatch):
    stored = []

    def noted(df, path, *args):
        if "/enriched/" in path:
            stored.append(df.columns)
        return overwrite(df, path, *args)

    monkeypatch.setattr(live, "overwrite", noted)
    found = jobs.stream_trajectory(spark, odd)
    assert len(stored) == 1 and not set(stored[0]) & {"raw_speed_kmh", "speed_kmh", "avg_speed_kmh", "total_km"}
    expected = batch.enriched_pings(spark, odd).select(*found.columns)
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0
