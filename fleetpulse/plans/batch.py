"""Batch jobs over a folder of stored tables.

Every function takes the Spark session and the folder that holds the tables
(``pings.parquet``, ``location_messages.parquet``, ``track_files.parquet``)
and returns a DataFrame.  Jobs whose purpose is to write (``enriched_pings``,
``load_track_files``, ...) write below the session's shared checkpoint folder
and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULT, FleetConfig
from fleetpulse.operators import alerts, views
from fleetpulse.operators.trajectory import (
    OK,
    dedupe_pings as _dedupe,
    trajectory,
    with_zone,
)
from fleetpulse.schemas import ENRICHED_COLUMNS
from fleetpulse.sinks.serving import store_entries
from fleetpulse.sources import messages as msg
from fleetpulse.sources import tracks
from fleetpulse.sources.tables import read_messages, read_pings, read_track_files
from fleetpulse.storage import new_run_dir, overwrite


def pings_of(spark: SparkSession, tables: str) -> DataFrame:
    return read_pings(spark, f"{tables}/pings.parquet")


def messages_of(spark: SparkSession, tables: str) -> DataFrame:
    return read_messages(spark, f"{tables}/location_messages.parquet")


def track_files_of(spark: SparkSession, tables: str) -> DataFrame:
    return read_track_files(spark, f"{tables}/track_files.parquet")


def _traj(spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    return trajectory(pings_of(spark, tables), cfg)


def _speeds(spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Every ping with its leg's measures, for queries that filter by them.

    Spark moves a filter below plain columns and works out the distance again
    for each mention of it; it can't do so with the output of ``inline``.
    """
    leg = F.struct("elapsed_s", "leg_km", "raw_speed_kmh", "leg_status", "speed_kmh")
    return _traj(spark, tables, cfg).select("taxi_id", "seq", "ts", F.inline(F.array(leg)))


def _zoned(spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Distinct pings with centre distance and zone; needs no ordered pass."""
    return with_zone(_dedupe(pings_of(spark, tables)), cfg)


def _in_zone(spark: SparkSession, tables: str, zone: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Distinct pings of one zone.

    Copies of a report are identical, so the zone filter runs before copies
    are collapsed and only that zone's rows are shuffled.
    """
    zoned = with_zone(pings_of(spark, tables), cfg).filter(F.col("zone") == zone)
    return zoned.dropDuplicates(["taxi_id", "seq"])


def _any_zone(spark: SparkSession, tables: str, zone: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Pings of one zone, copies included, for queries that are insensitive to copies."""
    return with_zone(pings_of(spark, tables), cfg).filter(F.col("zone") == zone)


# --- pings: dedupe, geofence and trajectory -------------------------------------------


def dedupe_pings(spark: SparkSession, tables: str) -> DataFrame:
    return _dedupe(pings_of(spark, tables))


def center_distance(spark: SparkSession, tables: str) -> DataFrame:
    return _zoned(spark, tables).select("taxi_id", "seq", "center_km")


def geofence_zones(spark: SparkSession, tables: str) -> DataFrame:
    return alerts.geofence_zones(_zoned(spark, tables))


def legs(spark: SparkSession, tables: str) -> DataFrame:
    return _traj(spark, tables).select(
        "taxi_id", "seq", "ts", "prev_seq", "prev_ts", "prev_longitude", "prev_latitude", "elapsed_s"
    )


def leg_distance(spark: SparkSession, tables: str) -> DataFrame:
    return _traj(spark, tables).filter(F.col("prev_seq").isNotNull()).select("taxi_id", "seq", "leg_km")


def forward_legs(spark: SparkSession, tables: str) -> DataFrame:
    return _traj(spark, tables).filter(F.col("elapsed_s") > 0).select("taxi_id", "seq", "elapsed_s", "leg_km")


def plausible_speeds(spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    t = _speeds(spark, tables, cfg)
    return t.filter(F.col("leg_status") == OK).select("taxi_id", "seq", "raw_speed_kmh")


def speed(spark: SparkSession, tables: str) -> DataFrame:
    return _speeds(spark, tables).filter(F.col("leg_status") == OK).select("taxi_id", "seq", "ts", "speed_kmh")


def rejected_legs(spark: SparkSession, tables: str) -> DataFrame:
    t = _speeds(spark, tables)
    return t.filter(F.col("leg_status").isin("non_increasing_time", "implausible_speed")).select(
        "taxi_id", "seq", "leg_status", "elapsed_s", "leg_km", "raw_speed_kmh"
    )


def running_avg_speed(spark: SparkSession, tables: str) -> DataFrame:
    return _traj(spark, tables).filter(F.col("leg_status") == OK).select("taxi_id", "seq", "avg_speed_kmh")


def running_distance(spark: SparkSession, tables: str) -> DataFrame:
    return _traj(spark, tables).select("taxi_id", "seq", "total_km")


def enriched_pings(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the per-ping trajectory table and write it."""
    out = new_run_dir(spark, "enriched_pings")
    return overwrite(_traj(spark, tables).select(*ENRICHED_COLUMNS), f"{out}/enriched")


# --- alerts ----------------------------------------------------------------------------


def speeding_events(spark: SparkSession, tables: str) -> DataFrame:
    return alerts.speeding_events(_speeds(spark, tables))


def area_warnings(spark: SparkSession, tables: str) -> DataFrame:
    return alerts.area_warnings(_in_zone(spark, tables, "warning"))


def area_violations(spark: SparkSession, tables: str) -> DataFrame:
    return alerts.area_violations(_in_zone(spark, tables, "violation"))


def alert_messages(spark: SparkSession, tables: str) -> DataFrame:
    return alerts.alert_messages(_traj(spark, tables))


def violation_messages(spark: SparkSession, tables: str) -> DataFrame:
    return alerts.violation_messages(_any_zone(spark, tables, "violation"))


def notification_feed(spark: SparkSession, tables: str) -> DataFrame:
    staging = new_run_dir(spark, "notification_feed")
    return alerts.notification_feed(_traj(spark, tables), staging=f"{staging}/speeding")


def alert_log_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Append the labelled speeding and leaving-area lines to an alert log table."""
    out = new_run_dir(spark, "alert_log")
    rows = alerts.alert_log(_traj(spark, tables))
    rows.write.mode("append").parquet(f"{out}/alert_log")
    return spark.read.parquet(f"{out}/alert_log")


# --- per-vehicle and fleet views ---------------------------------------------------------


def latest_location(spark: SparkSession, tables: str) -> DataFrame:
    return views.latest_location(pings_of(spark, tables))


def seen_taxis(spark: SparkSession, tables: str) -> DataFrame:
    return views.seen_taxis(pings_of(spark, tables))


def fleet_size(spark: SparkSession, tables: str) -> DataFrame:
    return views.fleet_size(pings_of(spark, tables))


def approx_fleet_size(spark: SparkSession, tables: str) -> DataFrame:
    return views.approx_fleet_size(pings_of(spark, tables))


def latest_speed(spark: SparkSession, tables: str) -> DataFrame:
    return views.latest_speed(_traj(spark, tables))


def latest_avg_speed(spark: SparkSession, tables: str) -> DataFrame:
    return views.latest_avg_speed(_traj(spark, tables))


def latest_distance(spark: SparkSession, tables: str) -> DataFrame:
    return views.latest_distance(_traj(spark, tables))


def fleet_distance(spark: SparkSession, tables: str) -> DataFrame:
    return views.fleet_distance(_traj(spark, tables))


def speeding_taxis(spark: SparkSession, tables: str) -> DataFrame:
    return views.speeding_taxis(_traj(spark, tables))


def speeding_count(spark: SparkSession, tables: str) -> DataFrame:
    return views.speeding_count(_traj(spark, tables))


def violating_taxis(spark: SparkSession, tables: str) -> DataFrame:
    return views.zone_taxis(_any_zone(spark, tables, "violation"), "violation")


def violation_count(spark: SparkSession, tables: str) -> DataFrame:
    return views.zone_count(_in_zone(spark, tables, "violation"), "violation")


def warned_taxis(spark: SparkSession, tables: str) -> DataFrame:
    return views.zone_taxis(_any_zone(spark, tables, "warning"), "warning")


def warning_count(spark: SparkSession, tables: str) -> DataFrame:
    return views.zone_count(_in_zone(spark, tables, "warning"), "warning")


def zone_counts(spark: SparkSession, tables: str) -> DataFrame:
    return views.zone_counts(_zoned(spark, tables))


def leg_status_counts(spark: SparkSession, tables: str) -> DataFrame:
    return views.leg_status_counts(_traj(spark, tables))


def distance_by_leg_status(spark: SparkSession, tables: str) -> DataFrame:
    return views.distance_by_leg_status(_traj(spark, tables))


def clean_fleet_distance(spark: SparkSession, tables: str) -> DataFrame:
    return views.clean_fleet_distance(_traj(spark, tables))


def approx_speed_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    return views.approx_speed_percentiles(_traj(spark, tables))


def taxi_summary(spark: SparkSession, tables: str) -> DataFrame:
    return views.taxi_summary(_traj(spark, tables))


def dashboard_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    return views.dashboard_from_summary(views.taxi_summary(_traj(spark, tables)))


def dashboard_payload(spark: SparkSession, tables: str) -> DataFrame:
    return views.dashboard_payload(dashboard_snapshot(spark, tables))


def visible_locations(spark: SparkSession, tables: str, hide_violators: bool = True) -> DataFrame:
    return views.visible_locations(with_zone(pings_of(spark, tables)), hide_violators)


def serving_store_export(spark: SparkSession, tables: str) -> DataFrame:
    """All serving views as key-value entries under the dashboard's key names."""
    out = new_run_dir(spark, "serving_store")
    traj = overwrite(_traj(spark, tables), f"{out}/trajectory")
    summary = views.taxi_summary(traj)
    feed = alerts.notification_feed(traj, staging=f"{out}/speeding")
    return overwrite(store_entries(summary, feed), f"{out}/entries")


def fleet_activity_hourly(spark: SparkSession, tables: str) -> DataFrame:
    return views.hourly_activity(_traj(spark, tables))


def area_excursions(spark: SparkSession, tables: str) -> DataFrame:
    return views.area_excursions(_zoned(spark, tables))


# --- location log ---------------------------------------------------------------------


def decode_messages(spark: SparkSession, tables: str) -> DataFrame:
    d = msg.decode_messages(messages_of(spark, tables))
    return d.select("partition", "offset", "accepted", "taxi_id", "ts", "longitude", "latitude")


def message_rejects(spark: SparkSession, tables: str) -> DataFrame:
    return msg.rejected_messages(msg.decode_messages(messages_of(spark, tables)))


def retried_messages(spark: SparkSession, tables: str) -> DataFrame:
    return msg.retried_messages(messages_of(spark, tables))


def encode_messages(spark: SparkSession, tables: str) -> DataFrame:
    return msg.encode_messages(_dedupe(pings_of(spark, tables)))


# --- track files ----------------------------------------------------------------------


def scan_tracks(spark: SparkSession, tables: str) -> DataFrame:
    return tracks.scan_tracks(track_files_of(spark, tables))


def id_from_filename(spark: SparkSession, tables: str) -> DataFrame:
    return tracks.id_from_filename(track_files_of(spark, tables))


def scan_tolerant(spark: SparkSession, tables: str) -> DataFrame:
    return tracks.scan_tolerant(track_files_of(spark, tables))


def normalize_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    return tracks.normalize_timestamps(track_files_of(spark, tables))


def merge_tracks(spark: SparkSession, tables: str) -> DataFrame:
    return tracks.merge_tracks(track_files_of(spark, tables))


def order_by_time(spark: SparkSession, tables: str) -> DataFrame:
    out = new_run_dir(spark, "order_by_time")
    return tracks.order_by_time(track_files_of(spark, tables), staging=f"{out}/lines")


def track_rejects(spark: SparkSession, tables: str) -> DataFrame:
    return tracks.track_rejects(track_files_of(spark, tables))


def track_file_report(spark: SparkSession, tables: str) -> DataFrame:
    return tracks.track_file_report(track_files_of(spark, tables))
