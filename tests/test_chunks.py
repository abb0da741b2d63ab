"""Busy vehicles are cut where their rows are."""

import pytest
from pyspark.sql import functions as F

from fleetpulse.config import FleetConfig
from fleetpulse.operators.chunks import CHUNK, HOT, plan_chunks
from fleetpulse.operators.trajectory import trajectory
from tests.helpers import assert_same


def _spread(spark, how):
    """12,000 rows of a busy vehicle and 100 of another, at unevenly spread positions."""
    i = F.col("id")
    position = {
        "gaps": i * 1_000_000,
        "burst": F.when(i % 10 == 0, i * 300_000_000).otherwise(1_800_000_000_000 + i * 300_000),  # nine tenths within an hour
        "dense": i,
        "negative": i * i * i - 10**11,
    }[how]
    busy = spark.range(12_000).select(F.lit("busy").alias("taxi_id"), position.cast("long").alias("seq"))
    return busy.union(spark.range(100).select(F.lit("calm"), "id"))


@pytest.mark.parametrize("how", ["gaps", "burst", "dense", "negative"])
@pytest.mark.parametrize("unique", [True, False])
def test_chunks_hold_about_as_many_rows_as_wanted(spark, how, unique):
    rows = _spread(spark, how)
    plan = plan_chunks(rows, ["taxi_id"], F.col("seq"), FleetConfig(chunk_rows=1000), unique_position=unique)
    found = plan.apply(rows).groupBy("taxi_id", HOT, CHUNK).agg(F.count("*").alias("n"), F.min("seq").alias("low"), F.max("seq").alias("high"))
    busy = found.where("taxi_id = 'busy'").orderBy(CHUNK).collect()
    assert sum(r.n for r in busy) == 12_000 and max(r.n for r in busy) <= 1500
    assert 10 <= len(busy) <= min(14, plan.max_chunks) and all(r[HOT] for r in busy)
    assert all(a.high < b.low for a, b in zip(busy, busy[1:]))
    assert [(r[HOT], r[CHUNK], r.n) for r in found.where("taxi_id = 'calm'").collect()] == [(False, 0, 100)]


def test_trajectory_of_a_split_vehicle_with_gaps(spark):
    rows = _spread(spark, "gaps").withColumns({
        "ts": F.timestamp_seconds(1_700_000_000 + F.col("seq") / 50_000).cast("timestamp_ntz"),
        "longitude": 116.3 + F.pmod(F.hash("seq"), F.lit(100)) / 1000, "latitude": F.lit(39.9),
    })
    assert_same(trajectory(rows, FleetConfig(chunk_rows=700)), trajectory(rows).toPandas(), ["taxi_id", "seq"])
