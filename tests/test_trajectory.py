"""The ordered per-vehicle pass: golden values, thresholds, chunking and rounds."""

import pytest
from pyspark.sql import functions as F

from fleetpulse.config import FleetConfig
from fleetpulse.operators import alerts, views
from fleetpulse.operators.trajectory import enriched, leg_status_of, trajectory, zone_of
from fleetpulse.plans.monitor import enrich_in_rounds, seq_bounds
from fleetpulse.schemas import ENRICHED_COLUMNS, PINGS
from fleetpulse.sources.tables import read_pings
from tests.fixtures import TRAJECTORY_EXPECTED, trajectory_pings
from tests.helpers import assert_same


def _r(x):
    return None if x is None else round(x, 4)


@pytest.mark.parametrize("chunk_rows", [2_000_000, 2])
@pytest.mark.parametrize("with_replays", [False, True])
def test_golden_trajectory(spark, chunk_rows, with_replays):
    cfg = FleetConfig(chunk_rows=chunk_rows)
    got = trajectory(trajectory_pings(spark, with_replays), cfg).collect()
    assert len(got) == 13
    for r in got:
        exp = TRAJECTORY_EXPECTED[r.seq]
        actual = (_r(r.leg_km), _r(r.speed_kmh), _r(r.avg_speed_kmh), _r(r.total_km), _r(r.center_km), r.leg_status, r.zone)
        assert actual == exp, (r.seq, actual, exp)


def test_golden_final_state(spark):
    traj = trajectory(trajectory_pings(spark, with_replays=True))
    dash = views.dashboard_from_summary(views.taxi_summary(traj)).first()
    assert dash.currently_driving == 4
    assert round(dash.total_distance, 2) == 56.71
    assert dash.speeding_incidents == ["A"]
    assert dash.leaving_area_warnings == ["A"]
    assert dash.area_violations == ["A", "C"]
    assert views.speeding_count(traj).first().incidents == 2
    zoned = traj
    assert views.zone_count(zoned, "warning").first().incidents == 2
    assert views.zone_count(zoned, "violation").first().incidents == 4
    assert alerts.violation_messages(zoned).count() == 2


def test_thresholds_are_exact(spark):
    df = spark.createDataFrame([(15.0,), (15.0000001,), (30.0,), (30.0000001,)], "d double")
    assert [r.z for r in df.select(zone_of(F.col("d")).alias("z")).collect()] == [
        "inside",
        "warning",
        "warning",
        "violation",
    ]
    legs = spark.createDataFrame(
        [(1, 10, 0.0), (1, 10, 300.0), (1, 10, 300.0000001), (1, 0, None), (1, -5, None), (None, None, None)],
        "p long, e long, raw double",
    )
    status = [r.s for r in legs.select(leg_status_of(F.col("p"), F.col("e"), F.col("raw")).alias("s")).collect()]
    assert status == ["ok", "ok", "implausible_speed", "non_increasing_time", "non_increasing_time", "first"]
    speeds = spark.createDataFrame([("X", 1, None, 50.0), ("X", 2, None, 50.0000001)], "taxi_id string, seq long, ts timestamp_ntz, speed_kmh double")
    assert [r.seq for r in alerts.speeding_events(speeds).collect()] == [2]


def test_empty_input(spark):
    empty = spark.createDataFrame([], PINGS)
    traj = trajectory(empty)
    assert traj.count() == 0
    dash = views.dashboard_from_summary(views.taxi_summary(traj)).first()
    assert (dash.currently_driving, dash.total_distance) == (0, 0.0)
    assert dash.area_violations == [] and dash.speeding_incidents == [] and dash.leaving_area_warnings == []
    assert views.fleet_size(empty).first().currently_driving == 0


def test_chunked_pass_equals_single_pass(spark, odd):
    pings = read_pings(spark, f"{odd}/pings.parquet")
    whole = enriched(pings).toPandas()
    split = enriched(pings, FleetConfig(chunk_rows=37)).select(*ENRICHED_COLUMNS)
    assert_same(split, whole, ["taxi_id", "seq"])


def test_total_distance_never_decreases_and_counts_add_up(spark, odd):
    traj = trajectory(read_pings(spark, f"{odd}/pings.parquet"), FleetConfig(chunk_rows=500))
    from pyspark.sql import Window

    w = Window.partitionBy("taxi_id").orderBy("seq")
    drops = traj.withColumn("prev_total", F.lag("total_km").over(w)).filter(F.col("total_km") < F.col("prev_total"))
    assert drops.count() == 0
    n = traj.count()
    assert views.leg_status_counts(traj).agg(F.sum("legs")).first()[0] == n
    assert views.zone_counts(traj).agg(F.sum("pings")).first()[0] == n
    firsts = views.leg_status_counts(traj).filter(F.col("leg_status") == "first")
    assert firsts.count() == traj.select("taxi_id").distinct().count()
    assert firsts.filter(F.col("legs") != 1).count() == 0


@pytest.mark.parametrize("rounds", [1, 4])
def test_rounds_with_carried_state_equal_single_pass(spark, odd, scratch, rounds):
    pings = read_pings(spark, f"{odd}/pings.parquet")
    whole = enriched(pings).toPandas()
    got = enrich_in_rounds(pings, seq_bounds(pings, rounds), f"{scratch}/rounds")
    assert_same(got, whole, ["taxi_id", "seq"])


def test_batch_core_has_one_exchange_and_no_python(spark, sf001):
    plan = trajectory(read_pings(spark, f"{sf001}/pings.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert plan.count("Exchange") == 1, plan


def test_split_vehicles_reuse_the_data_shuffle(spark, sf001):
    traj = trajectory(read_pings(spark, f"{sf001}/pings.parquet"), FleetConfig(chunk_rows=2000))
    traj.collect()
    plan = traj._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final, final


def test_fleet_views_on_empty_input(spark):
    import json

    empty = spark.createDataFrame([], PINGS)
    traj = trajectory(empty)
    assert views.approx_fleet_size(empty).first().taxis_estimate == 0.0
    assert views.fleet_distance(traj).first().total_distance == 0.0
    assert views.speeding_count(traj).first().incidents == 0
    assert views.zone_count(traj, "violation").first().incidents == 0
    assert tuple(views.clean_fleet_distance(traj).first()) == (0.0, 0.0, 0.0)
    assert alerts.notification_feed(traj).count() == 0
    payload = json.loads(views.dashboard_payload(views.dashboard_from_summary(views.taxi_summary(traj))).first().payload)
    assert payload == {
        "currently_driving": 0,
        "total_distance": 0.0,
        "area_violations": [],
        "speeding_incidents": [],
        "leaving_area_warnings": [],
    }
