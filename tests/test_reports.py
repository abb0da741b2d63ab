"""Traffic speeds against SQL; log health and silences against plain versions."""

import dataclasses
import datetime as dt
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULT
from fleetpulse.functions.time import micros_ntz
from fleetpulse.operators.medians import exact_medians
from fleetpulse.plans import batch, batch_sql, reports
from fleetpulse.schemas import MESSAGES
from fleetpulse.sources import messages as msg
from fleetpulse.streaming import jobs
from tests.helpers import assert_same, duck

HOUR = 3_600_000_000


def test_traffic_speeds_match_sql(spark, odd):
    expected = duck(odd, batch_sql.TRAFFIC_SPEEDS_SQL)
    assert_same(reports.traffic_speeds(spark, odd), expected, ["cell_lat", "cell_lon", "hour"])
    small = dataclasses.replace(DEFAULT, chunk_rows=300)
    assert_same(reports.traffic_speeds(spark, odd, small), expected, ["cell_lat", "cell_lon", "hour"])


def test_medians_of_split_groups(spark):
    values = {"a": list(range(101)), "b": [1.0] * 60 + [2.0] * 60, "c": [7.0]}
    df = spark.createDataFrame([(k, float(v), i) for k, vs in values.items() for i, v in enumerate(vs)], "k string, v double, i long")
    got = exact_medians(df, ["k"], "v", ["i"], "m", dataclasses.replace(DEFAULT, chunk_rows=20))
    assert {r.k: r.m for r in got.collect()} == {k: statistics.median(vs) for k, vs in values.items()}


def test_log_health(spark, odd):
    log = batch.messages_of(spark, odd)
    bounds = F.unix_micros("log_time").alias("at"), micros_ntz(F.col("ts")).alias("said")
    rows = msg.decode_messages(log).select("partition", "offset", *bounds, "accepted", "key", "value").collect()
    seen, expected = set(), defaultdict(lambda: [0, 0, 0, []])
    for r in sorted(rows, key=lambda r: (r.at, r.partition, r.offset)):
        of_hour = expected[r.partition, r.at // HOUR]
        same = (None if r.key is None else bytes(r.key), None if r.value is None else bytes(r.value))
        of_hour[0] += 1
        of_hour[1] += not r.accepted
        of_hour[2] += same in seen
        seen.add(same)
        if r.accepted:
            of_hour[3].append((r.at - r.said) / 1e6)
    got = reports.log_health_hourly(spark, odd).withColumn("hour", F.unix_micros("hour")).collect()
    assert len(got) == len(expected)
    for r in got:
        messages, rejected, repeats, delays = expected[r.partition, r.hour // HOUR]
        assert (r.messages, r.rejected, r.repeats) == (messages, rejected, repeats)
        want = (statistics.median(delays), max(delays)) if delays else (None, None)
        assert (r.median_delay_s, r.max_delay_s) == (pytest.approx(want) if delays else want)


def _message(taxi, minute, partition, offset):
    """A made-up log message; without a vehicle, one that can't be read."""
    value = f'{{"taxi_id":"{taxi}","timestamp":"2008-02-02 13:00:00","longitude":{116 + minute / 1000},"latitude":39.9}}' if taxi else "?"
    at = dt.datetime(2008, 2, 2, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    return None, value.encode(), "log", partition, offset, at, 0


def test_silences_follow_the_log(spark, scratch):
    """A silence shows while it lasts, ends when the vehicle reports, and goes when a late message disproves it."""
    folder = f"{scratch}/log"

    def after(*messages):
        spark.createDataFrame(messages, MESSAGES).coalesce(1).write.mode("append").parquet(folder)
        stream = jobs.table_stream(spark, folder, "*.parquet", MESSAGES)
        jobs._run(jobs.watch_silences(stream, f"{scratch}/views", f"{scratch}/checkpoint"))
        minute = lambda c: ((F.unix_seconds(c) - 1201910400) / 60).cast("int")
        found = jobs.silent_vehicles(spark, f"{scratch}/views")
        return {tuple(r) for r in found.select("taxi_id", minute("silent_since"), F.round("last_longitude", 3), minute("resumed_at")).collect()}

    assert after(_message("a", 0, 0, 0), _message("b", 5, 0, 1), _message("a", 30, 0, 2)) == set()
    assert after(_message(None, 50, 0, 3)) == {("b", 5, 116.005, None)}
    assert after(_message("b", 70, 0, 4)) == {("b", 5, 116.005, 70), ("a", 30, 116.03, None)}
    assert after(_message("b", 35, 1, 0), _message("a", 60, 1, 1)) == {("b", 35, 116.035, 70)}


def test_stored_log_has_its_silences(spark, odd):
    rows = msg.accepted_locations(msg.decode_messages(batch.messages_of(spark, odd))).collect()
    newest = batch.messages_of(spark, odd).agg(F.max("timestamp")).first()[0]
    tracks = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.log_time, r.partition, r.offset)):
        tracks[r.taxi_id].append(r.log_time)
    gap = dt.timedelta(minutes=30)
    expected = {(t, a, b) for t, times in tracks.items() for a, b in zip(times, times[1:]) if b - a > gap}
    expected |= {(t, times[-1], None) for t, times in tracks.items() if newest - times[-1] > gap}
    got = jobs.stream_silent_vehicles(spark, odd).select("taxi_id", "silent_since", "resumed_at").collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
