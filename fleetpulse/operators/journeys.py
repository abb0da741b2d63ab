"""The tracks vehicles really drove, and the trips they made.

GPS receivers now and then report a place the vehicle cannot have reached.
:func:`driven_reports` drops those: going through a vehicle's reports by time,
it keeps each one that can be driven to from the last one kept.  Which reports
are kept thus depends on all before them, which no window function can
express, so an Arrow function goes through each vehicle in order.  A busy
vehicle is split into stretches of time.  Each stretch first assumes that it
starts afresh.  Where its first report can't be reached from what earlier
stretches kept last, the stretch alone is worked out again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULT, FleetConfig
from fleetpulse.functions.geo import haversine_km
from fleetpulse.functions.time import micros_ntz
from fleetpulse.operators.chunks import CHUNK, HOT, greatest_before, plan_chunks, ranked
from fleetpulse.operators.trajectory import trajectory
from fleetpulse.schemas import PING_COLUMNS
from fleetpulse.storage import new_run_dir, overwrite

HOUR_US = 3_600_000_000
PLACE = "struct<at:bigint,longitude:double,latitude:double>"


def _km(lon1, lat1, lon2, lat2, radius_km: float):
    """Great-circle distance of places in degrees, as :func:`haversine_km` has it."""
    a = np.sin(np.radians(lat2 - lat1) / 2) ** 2
    a = a + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    a = np.minimum(a, 1.0)
    return 2 * radius_km * np.arctan2(np.sqrt(a), np.sqrt(1 - a))


def kept_places(at: np.ndarray, lon: np.ndarray, lat: np.ndarray, max_kmh: float, radius_km: float) -> np.ndarray:
    """Which of a vehicle's places, ordered by time ``at`` in microseconds, it can have driven to; the first one counts."""
    kept, last = np.zeros(len(at), bool), len(at) - 1

    def reached(a, b):
        return _km(lon[a], lat[a], lon[b], lat[b], radius_km) <= max_kmh * ((at[b] - at[a]) / HOUR_US)

    # From a kept place on, all are kept up to the first that its neighbour doesn't reach.
    breaks = np.append(np.flatnonzero(~reached(slice(None, -1), slice(1, None))), last)
    here = 0
    while here <= last:
        stop = breaks[np.searchsorted(breaks, here)]
        kept[here : stop + 1] = True
        here, width = stop + 2, 16
        while here <= last:
            found = np.flatnonzero(reached(stop, slice(here, here + width)))
            if len(found):
                here += found[0]
                break
            here, width = here + width, width * 2
    return kept


def _marked(table: pa.Table, cfg: FleetConfig) -> pa.Table:
    """One vehicle's stretch in order, copies of a report removed, with ``kept``; ``came`` is the place kept before it."""
    table = table.sort_by([("at", "ascending"), ("seq", "ascending")])
    seq = table["seq"].to_numpy()
    table = table.filter(pa.array(np.append(True, seq[1:] != seq[:-1])))
    at, lon, lat = (table[c].to_numpy() for c in ("at", "longitude", "latitude"))
    real = np.flatnonzero((lon != 0) | (lat != 0))
    came, kept = table["came"][0].as_py(), np.zeros(len(at), bool)
    places = [at[real], lon[real], lat[real]]
    if came is not None:
        places = [np.append(came[c], p) for c, p in zip(("at", "longitude", "latitude"), places)]
    if len(real):
        kept[real] = kept_places(*places, cfg.max_speed_kmh, cfg.earth_radius_km)[-len(real) :]
    return table.append_column("kept", pa.array(kept))


def _ends(cfg: FleetConfig) -> Callable[[pa.Table], pa.Table]:
    """A stretch's first and last kept places, and the place it was told to come from."""

    def ends(table: pa.Table) -> pa.Table:
        marked = _marked(table, cfg)
        kept = marked.filter(marked["kept"]).select(["at", "longitude", "latitude"]).to_pylist()[:: max(marked["kept"].to_numpy().sum() - 1, 1)]
        place = pa.struct([("at", pa.int64()), ("longitude", pa.float64()), ("latitude", pa.float64())])
        one = lambda v: pa.array([v], place)
        return pa.table({
            "taxi_id": marked["taxi_id"][:1], CHUNK: marked[CHUNK][:1], "first": one(kept[0] if kept else None),
            "last": one(kept[-1] if kept else None), "came": one(marked["came"][0].as_py()),
        })

    return ends


def _arrivals(rows: DataFrame, cfg: FleetConfig) -> DataFrame:
    """For each stretch of the busy vehicles in ``rows``, the place that earlier stretches kept last (``came``)."""
    spark, keys = rows.sparkSession, ["taxi_id", CHUNK]
    schema = f"taxi_id string, {CHUNK} bigint, first {PLACE}, last {PLACE}, came {PLACE}"
    ends = rows.withColumn("came", F.lit(None).cast(PLACE)).groupBy(*keys).applyInArrow(_ends(cfg), schema)
    earlier = Window.partitionBy("taxi_id").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    while True:
        ends = overwrite(ends, new_run_dir(spark, "stretch-ends"))
        found = ends.withColumn("true", F.last("last", ignorenulls=True).over(earlier))
        a, b = F.col("true"), F.col("first")
        km = haversine_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"], cfg.earth_radius_km)
        # A stretch that started afresh is right if its first place can be reached, or if it has none.
        afresh = F.col("came").isNull() & (b.isNull() | (km <= cfg.max_speed_kmh * ((b["at"] - a["at"]) / HOUR_US)))
        wrong = found.filter(~(a.eqNullSafe(F.col("came")) | F.coalesce(afresh, F.lit(False))))
        wrong = overwrite(wrong.select(*keys, a.alias("came")), new_run_dir(spark, "stretches-to-redo"))
        if wrong.isEmpty():
            return found.select(*keys, a.alias("came"))
        again = rows.join(wrong, keys).groupBy(*keys).applyInArrow(_ends(cfg), schema)
        ends = ends.join(wrong, keys, "left_anti").unionByName(again)


def driven_reports(pings: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """``taxi_id, seq, ts, longitude, latitude, at, kept``: whether the vehicle can have been where each report says.

    Reports are taken by ``ts``, then ``seq``; ``at`` is ``ts`` in
    microseconds.  Copies (equal ``taxi_id`` and ``seq``) count once, (0, 0) is
    no position, and reports without a vehicle ID are left out.  The result is
    stored.
    """
    base = pings.select(*PING_COLUMNS, micros_ntz(F.col("ts")).alias("at")).filter(F.col("taxi_id").isNotNull())
    plan = plan_chunks(base, ["taxi_id"], F.col("at"), cfg)
    rows = plan.apply(base)
    if plan.split:
        arrivals = _arrivals(rows.filter(F.col(HOT)).drop(HOT), cfg)
        rows = rows.join(F.broadcast(arrivals) if plan.broadcast_carry else arrivals, ["taxi_id", CHUNK], "left")
    else:
        rows = rows.withColumn("came", F.lit(None).cast(PLACE))
    columns = [*PING_COLUMNS, "at", "kept"]
    schema = "taxi_id string, seq bigint, ts timestamp_ntz, longitude double, latitude double, at bigint, kept boolean"
    marked = rows.drop(HOT).groupBy("taxi_id", CHUNK).applyInArrow(lambda t: _marked(t, cfg).select(columns), schema)
    return overwrite(marked, new_run_dir(pings.sparkSession, "driven-reports"))


def _kept_legs(reports: DataFrame, cfg: FleetConfig) -> DataFrame:
    """The trajectory through the kept reports, ``seq`` being their place in order: ``(at, seq)``."""
    kept = reports.filter("kept").withColumn("seq", F.struct("at", "seq"))
    return trajectory(kept, cfg, position="seq.at")


def driven_tracks(pings: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Every report, whether the track that the vehicle drove goes through it, and the distance along that track.

    ``km`` is the distance from the kept report before, 0 for a vehicle's
    first; ``km`` and ``total_km`` are null for reports that aren't kept.
    """
    reports = driven_reports(pings, cfg)
    km = F.coalesce("leg_km", F.lit(0.0)).alias("km")
    legs = _kept_legs(reports, cfg).select("taxi_id", "seq.seq", "ts", "longitude", "latitude", F.lit(True).alias("kept"), km, "total_km")
    none = F.lit(None).cast("double")
    return legs.union(reports.filter("not kept").select(*PING_COLUMNS, "kept", none, none))


def _edge(name: str, pick: Callable[[Column, Column], Column]) -> list[Column]:
    """Columns of a trip's first or last report."""
    report = pick(F.struct("seq.seq", "ts", "longitude", "latitude"), F.col("pos"))
    return [report[c].alias(f"{name}_{c}") for c in ("seq", "ts", "longitude", "latitude")]


def vehicle_trips(pings: DataFrame, slow_kmh: float = 5.0, stop_minutes: float = 10.0, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """The logbook: each vehicle's trips between stops, with their first and last reports and the distance.

    Works on the reports that :func:`driven_reports` keeps.  A stop is an
    unbroken run of legs slower than ``slow_kmh`` that takes more than
    ``stop_minutes`` in all; a trip is what lies between stops, if the vehicle
    moved at all.  Vehicles without a trip have no row.

    Stops are rare (no more fit into an hour than ``60 / stop_minutes``), so
    only the search for them needs splitting for busy vehicles.
    """
    spark = pings.sparkSession
    legs = _kept_legs(driven_reports(pings, cfg), cfg)
    took = F.col("seq.at") - F.col("prev_seq.at")
    slow = F.coalesce((took == 0) | (F.col("leg_km") < slow_kmh * (took / HOUR_US)), F.lit(False))
    legs = legs.select("taxi_id", "seq", "ts", "longitude", "latitude", "exact_km", took.alias("took"), slow.alias("slow"))
    legs = overwrite(legs, new_run_dir(spark, "kept-legs"))
    legs = overwrite(ranked(legs, ["taxi_id"], [F.col("seq")], "pos", cfg), new_run_dir(spark, "numbered-legs"))

    # Slow legs are in one run if the same report was the last to end a faster leg, or to start the track.
    runs = greatest_before(legs, ["taxi_id"], "pos", F.when(~F.col("slow"), F.col("pos")), "end", cfg).filter("slow")
    stops = runs.groupBy("taxi_id", "end").agg(F.max("pos").alias("resumed"), F.sum("took").alias("took"))
    stops = stops.filter(F.col("took") > stop_minutes * 60_000_000).select("taxi_id", "end", "resumed", F.lit(True).alias("moved"))
    moved = F.max(~F.col("slow") & F.col("took").isNotNull())
    tracks = legs.groupBy("taxi_id").agg(F.max("pos").alias("end"), F.lit(None).cast("long").alias("resumed"), moved.alias("moved"))
    order = Window.partitionBy("taxi_id").orderBy("end")
    trips = stops.union(tracks).withColumn("start", F.coalesce(F.lag("resumed").over(order), F.lit(1)))
    trips = trips.filter("start < end and moved").withColumn("trip_no", F.row_number().over(order).cast("long"))

    edges = trips.select("taxi_id", "trip_no", F.explode(F.array("start", "end")).alias("pos"))
    return legs.join(edges, ["taxi_id", "pos"]).groupBy("taxi_id", "trip_no").agg(
        *_edge("start", F.min_by), *_edge("end", F.max_by), (F.max("pos") - F.min("pos") + 1).alias("reports"),
        (F.max("exact_km") - F.min("exact_km")).cast("double").alias("km"),
    )
