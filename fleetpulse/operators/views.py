"""Per-vehicle and fleet-wide serving views.

Each view is one aggregate with map-side partial aggregation: a busy vehicle
is combined within every task before the shuffle, so no task receives all
of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULT, FleetConfig
from fleetpulse.operators.alerts import speeding_events
from fleetpulse.operators.chunks import greatest_before
from fleetpulse.operators.trajectory import OK
from fleetpulse.schemas import SUMMARY_COLUMNS

ZONES = ("inside", "warning", "violation")


def latest_location(pings: DataFrame) -> DataFrame:
    """Each vehicle's last ping by arrival (greatest ``seq``), even a late or bad one."""
    last = (F.max_by(c, F.col("seq")).alias(c) for c in ("ts", "latitude", "longitude"))
    return pings.groupBy("taxi_id").agg(F.max("seq").alias("seq"), *last)


def seen_taxis(pings: DataFrame) -> DataFrame:
    """Every vehicle ever seen; IDs compare exactly, so '0123' and '123' differ."""
    return pings.select("taxi_id").distinct()


def fleet_size(pings: DataFrame) -> DataFrame:
    """Exact number of distinct vehicles."""
    return pings.agg(F.count_distinct("taxi_id").cast("long").alias("currently_driving"))


def approx_fleet_size(pings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct vehicles (1% standard error)."""
    return pings.agg(F.approx_count_distinct("taxi_id", rsd).cast("double").alias("taxis_estimate"))


def latest_speed(traj: DataFrame) -> DataFrame:
    """Each vehicle's valid speed with the greatest ``seq``."""
    speeds = traj.filter(F.col("leg_status") == OK)
    return speeds.groupBy("taxi_id").agg(F.max("seq").alias("seq"), F.max_by("speed_kmh", F.col("seq")).alias("speed_kmh"))


def latest_avg_speed(traj: DataFrame) -> DataFrame:
    """Mean of each vehicle's valid speeds (zeros included) and their number."""
    speeds = traj.filter(F.col("leg_status") == OK)
    return speeds.groupBy("taxi_id").agg(
        F.avg("speed_kmh").alias("avg_speed_kmh"), F.count(F.lit(1)).alias("samples")
    )


def latest_distance(traj: DataFrame) -> DataFrame:
    """Each vehicle's cumulative distance after its last ping, all legs counted."""
    return traj.groupBy("taxi_id").agg(F.max_by("total_km", F.col("seq")).alias("total_km"))


def fleet_distance(traj: DataFrame) -> DataFrame:
    """Total distance of the fleet, violators included; 0.0 when empty."""
    per_taxi = latest_distance(traj)
    return per_taxi.agg(F.coalesce(F.sum("total_km"), F.lit(0.0)).alias("total_distance"))


def speeding_taxis(traj: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Vehicles that ever sped."""
    return speeding_events(traj, cfg).select("taxi_id").distinct()


def speeding_count(traj: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Number of speeding legs in the whole fleet."""
    return speeding_events(traj, cfg).agg(F.count(F.lit(1)).alias("incidents"))


def zone_taxis(zoned: DataFrame, zone: str) -> DataFrame:
    """Vehicles with at least one ping in ``zone``."""
    return zoned.filter(F.col("zone") == zone).select("taxi_id").distinct()


def zone_count(zoned: DataFrame, zone: str) -> DataFrame:
    """Number of distinct pings in ``zone``."""
    return zoned.filter(F.col("zone") == zone).agg(F.count(F.lit(1)).alias("incidents"))


def zone_counts(zoned: DataFrame) -> DataFrame:
    """Distinct pings per vehicle and zone."""
    return zoned.groupBy("taxi_id", "zone").agg(F.count(F.lit(1)).alias("pings"))


def leg_status_counts(traj: DataFrame) -> DataFrame:
    """Legs per vehicle and status; every vehicle has exactly one 'first'."""
    return traj.groupBy("taxi_id", "leg_status").agg(F.count(F.lit(1)).alias("legs"))


def distance_by_leg_status(traj: DataFrame) -> DataFrame:
    """Leg count and distance per vehicle and status, first pings excluded."""
    return (
        traj.filter(F.col("leg_status") != "first")
        .groupBy("taxi_id", "leg_status")
        .agg(F.count(F.lit(1)).alias("legs"), F.sum("leg_km").alias("km"))
    )


def clean_fleet_distance(traj: DataFrame) -> DataFrame:
    """Fleet distance split into legs with a valid speed and rejected legs."""
    legs = traj.filter(F.col("leg_status") != "first")
    ok = F.col("leg_status") == OK
    return legs.agg(
        F.coalesce(F.sum("leg_km"), F.lit(0.0)).alias("total_km"),
        F.coalesce(F.sum(F.when(ok, F.col("leg_km"))), F.lit(0.0)).alias("ok_km"),
        F.coalesce(F.sum(F.when(~ok, F.col("leg_km"))), F.lit(0.0)).alias("rejected_km"),
    )


def approx_speed_percentiles(traj: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of each vehicle's valid speeds.

    ``percentile_approx`` keeps a mergeable quantile sketch per vehicle, so a
    busy vehicle is summarised inside every task before the shuffle.
    """
    speeds = traj.filter(F.col("leg_status") == OK)
    agg = speeds.groupBy("taxi_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("speed_kmh", [0.5, 0.95], accuracy).alias("q"),
    )
    return agg.select("taxi_id", "samples", F.col("q")[0].alias("p50_kmh"), F.col("q")[1].alias("p95_kmh"))


def taxi_summary(traj: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """The per-vehicle serving summary in one aggregate over the trajectory table."""
    ok = F.col("leg_status") == OK
    last = {"ts": "last_ts", "latitude": "last_latitude", "longitude": "last_longitude"}
    return traj.groupBy("taxi_id").agg(
        F.count(F.lit(1)).alias("pings"),
        F.max("seq").alias("last_seq"),
        *(F.max_by(c, F.col("seq")).alias(name) for c, name in last.items()),
        F.max_by("speed_kmh", F.when(ok, F.col("seq"))).alias("latest_speed_kmh"),
        F.avg(F.when(ok, F.col("speed_kmh"))).alias("avg_speed_kmh"),
        F.max_by("total_km", F.col("seq")).alias("total_km"),
        F.count_if(F.col("speed_kmh") > F.lit(cfg.speed_limit_kmh)).alias("speeding_legs"),
        F.count_if(F.col("zone") == "warning").alias("warning_pings"),
        F.count_if(F.col("zone") == "violation").alias("violation_pings"),
    ).select(*SUMMARY_COLUMNS)


def hourly_activity(traj: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Vehicles, pings, distance and alerts of each clock hour that has a ping.

    A ping counts, with the leg that ends at it, in the hour of its own
    ``ts``.  Rows are first combined per vehicle and hour, so that vehicles
    are counted without a distinct over pings.
    """
    hour = F.window("ts", "1 hour").getField("start").alias("hour")
    sums = ("pings", "speeding_legs", "warning_pings", "violation_pings")
    each = traj.groupBy(hour, "taxi_id").agg(
        F.count(F.lit(1)).alias("pings"),
        F.coalesce(F.sum("leg_km"), F.lit(0.0)).alias("km"),
        F.count_if(F.col("speed_kmh") > F.lit(cfg.speed_limit_kmh)).alias("speeding_legs"),
        F.count_if(F.col("zone") == "warning").alias("warning_pings"),
        F.count_if(F.col("zone") == "violation").alias("violation_pings"),
    )
    found = each.groupBy("hour").agg(F.count(F.lit(1)).alias("taxis"), F.sum("km").alias("km"), *(F.sum(c).alias(c) for c in sums))
    return found.select("hour", "taxis", "pings", "km", *sums[1:])


def area_excursions(zoned: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Each unbroken run of a vehicle's pings beyond the outer radius, and whether the vehicle has a ping after it.

    ``zoned`` holds distinct pings.  Pings of one run share the last ping
    before it that was not a violation, which tells the runs apart.
    """
    outside = F.col("zone") == "violation"
    marked = greatest_before(zoned, ["taxi_id"], "seq", F.when(~outside, F.col("seq")), "since", cfg)
    runs = marked.filter(outside).groupBy("taxi_id", "since").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("pings"),
        F.min_by("ts", F.col("seq")).alias("first_ts"),
        F.max_by("ts", F.col("seq")).alias("last_ts"),
        F.max("center_km").alias("max_center_km"),
    )
    ends = zoned.groupBy("taxi_id").agg(F.max("seq").alias("_end"))
    return runs.join(ends, "taxi_id").withColumn("returned", F.col("_end") > F.col("last_seq")).drop("since", "_end")


def dashboard_from_summary(summary: DataFrame) -> DataFrame:
    """The dashboard row from a per-vehicle summary.

    The three ID lists are sorted ascending by byte order and are empty when
    no vehicle qualifies.  They grow with the fleet (not with the pings);
    the row-per-vehicle views are the forms to use for very large fleets.
    """

    def ids(cond):
        return F.sort_array(F.collect_list(F.when(cond, F.col("taxi_id"))))

    return summary.agg(
        F.count(F.lit(1)).alias("currently_driving"),
        F.coalesce(F.sum("total_km"), F.lit(0.0)).alias("total_distance"),
        ids(F.col("violation_pings") > 0).alias("area_violations"),
        ids(F.col("speeding_legs") > 0).alias("speeding_incidents"),
        ids(F.col("warning_pings") > 0).alias("leaving_area_warnings"),
    )


def dashboard_payload(dashboard: DataFrame) -> DataFrame:
    """The dashboard row as one JSON object."""
    return dashboard.select(F.to_json(F.struct(*dashboard.columns)).alias("payload"))


def visible_locations(zoned: DataFrame, hide_violators: bool = True) -> DataFrame:
    """Map rows: latest positions, minus every vehicle that ever left the outer area.

    One pass over the pings and their ``zone`` finds both, without a join.
    """
    last = (F.max_by(c, F.col("seq")).alias(c) for c in ("latitude", "longitude", "ts"))
    found = zoned.groupBy("taxi_id").agg(*last, F.max(F.col("zone") == "violation").alias("left_area"))
    if hide_violators:
        found = found.filter(~F.col("left_area"))
    return found.drop("left_area")
