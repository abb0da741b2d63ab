"""Driven tracks, trips and silences against plain versions that go through each vehicle report by report."""

import dataclasses
import datetime as dt
import math
import random
from itertools import groupby

import pytest

from fleetpulse.config import DEFAULT
from fleetpulse.operators.journeys import driven_tracks, vehicle_trips
from fleetpulse.plans import batch
from fleetpulse.schemas import PINGS

SPLIT = dataclasses.replace(DEFAULT, chunk_rows=40)
START = dt.datetime(2008, 2, 2, 13)


def km(a, b):
    (lon1, lat1), (lon2, lat2) = a, b
    h = math.sin(math.radians(lat2 - lat1) / 2) ** 2
    h += math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def plain_tracks(rows):
    """``{(taxi_id, seq): (kept, km, total)}`` and each vehicle's kept reports with the distance to them."""
    out, tracks = {}, {}
    for taxi, seq, ts, lon, lat in sorted(set(rows), key=lambda r: (r[0], r[2], r[1])):
        track = tracks.setdefault(taxi, [])
        leg = km(track[-1][2], (lon, lat)) if track else 0.0
        hours = (ts - track[-1][1]).total_seconds() / 3600 if track else 0.0
        if (lon, lat) == (0, 0) or leg > 300 * hours:
            out[taxi, seq] = (False, None, None)
            continue
        track.append((seq, ts, (lon, lat), leg))
        out[taxi, seq] = (True, leg, sum(t[3] for t in track))
    return out, tracks


def plain_trips(tracks):
    trips = {}
    for taxi, track in tracks.items():
        took = [0.0] + [(b[1] - a[1]).total_seconds() for a, b in zip(track, track[1:])]
        slow = [took[i] == 0 or track[i][3] / (took[i] / 3600) < 5 for i in range(len(track))]
        stopped = set()
        for is_slow, run in groupby(range(1, len(track)), key=lambda i: slow[i]):
            run = list(run)
            if is_slow and sum(took[i] for i in run) > 600:
                stopped |= set(run)
        number = 0
        for driving, run in groupby(range(1, len(track)), key=lambda i: i not in stopped):
            run = list(run)
            if driving and not all(slow[i] for i in run):
                number += 1
                trips[taxi, number] = (track[run[0] - 1][0], track[run[-1]][0], len(run) + 1, sum(track[i][3] for i in run))
    return trips


def made_up_pings(seed):
    """Invented drives with stops, GPS jumps, lost positions, shared times and repeated rows."""
    rng, rows = random.Random(seed), []
    for taxi, n in (("busy", 400), ("a", 60), ("b", 30), ("parked", 5), ("once", 1), ("lost", 2)):
        ts, lon, lat = START, 116.4, 39.9
        for seq in range(n):
            ts += dt.timedelta(seconds=rng.choice([0, 20, 60, 180, 400.25]))
            if taxi != "parked" and (seq // 12) % 3:
                lon, lat = lon + rng.uniform(-0.02, 0.02), lat + rng.uniform(-0.02, 0.02)
            jump = rng.choice([0] * 8 + [3.0]) if (seq // 30) % 2 else 0
            place = (0.0, 0.0) if taxi == "lost" or rng.random() < 0.03 else (lon + jump, lat)
            rows += [(taxi, seq, ts, *place)] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def check(pings, rows, cfg):
    expected, tracks = plain_tracks(rows)
    got = {(r.taxi_id, r.seq): (r.kept, r.km, r.total_km) for r in driven_tracks(pings, cfg).collect()}
    assert got.keys() == expected.keys()
    for key, (kept, leg, total) in expected.items():
        assert got[key][0] == kept, key
        assert got[key][1:] == (pytest.approx((leg, total), abs=1e-6) if kept else (None, None)), key
    trips = plain_trips(tracks)
    found = {(r.taxi_id, r.trip_no): (r.start_seq, r.end_seq, r.reports, pytest.approx(r.km, abs=1e-6)) for r in vehicle_trips(pings, cfg=cfg).collect()}
    assert found == trips
    return expected, trips


@pytest.mark.parametrize("cfg", [DEFAULT, SPLIT], ids=["whole", "split"])
def test_made_up_drives(spark, cfg):
    rows = made_up_pings(5)
    expected, trips = check(spark.createDataFrame(rows, PINGS), rows, cfg)
    assert {kept for kept, _, _ in expected.values()} == {True, False}
    assert len(trips) > 10 and not {"parked", "once", "lost"} & {taxi for taxi, _ in trips}


def test_a_stretch_that_starts_with_jumps(spark):
    """Every stretch after the first begins at a place that can't be reached; all of the second stay out."""
    far = lambda i: 116.4 if i < 40 or i >= 90 else 160.0
    rows = [("busy", i, START + dt.timedelta(seconds=i), far(i), 39.9) for i in range(200)] + [("x", 0, START, 1.0, 1.0)]
    expected, _ = check(spark.createDataFrame(rows, PINGS), rows, SPLIT)
    assert sum(not kept for kept, _, _ in expected.values()) == 50


def test_stored_tables_and_no_rows(spark, odd):
    pings = batch.pings_of(spark, odd)
    check(pings, [tuple(r) for r in pings.select(*PINGS.names).collect()], DEFAULT)
    empty = spark.createDataFrame([], PINGS)
    assert driven_tracks(empty).count() == vehicle_trips(empty).count() == 0
