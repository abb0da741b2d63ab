"""Speeding and geofence alerts derived from the trajectory table.

Alerts fire on every qualifying row, whatever the direction of travel: a
vehicle parked outside the outer radius raises a violation with every ping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULT, FleetConfig
from fleetpulse.functions.text import speeding_message, violation_message, warning_message
from fleetpulse.operators.chunks import ranked
from fleetpulse.storage import overwrite

SPEEDING_LABEL = "Speeding Notification"
LEAVING_AREA_LABEL = "Leaving Area Notification"


def speeding_events(traj: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """One row per valid speed strictly above the limit (exactly the limit is not speeding)."""
    return traj.filter(F.col("speed_kmh") > F.lit(cfg.speed_limit_kmh)).select("taxi_id", "seq", "ts", "speed_kmh")


def geofence_zones(zoned: DataFrame) -> DataFrame:
    """``taxi_id, seq, center_km, zone`` of each distinct ping."""
    return zoned.select("taxi_id", "seq", "center_km", "zone")


def area_warnings(zoned: DataFrame) -> DataFrame:
    """Pings in the warning ring with their alert text."""
    return zoned.filter(F.col("zone") == "warning").select(
        "taxi_id", "seq", "ts", "center_km", warning_message(F.col("taxi_id"), F.col("center_km")).alias("message")
    )


def area_violations(zoned: DataFrame) -> DataFrame:
    """Pings beyond the outer radius with their alert text."""
    return zoned.filter(F.col("zone") == "violation").select(
        "taxi_id", "seq", "ts", "center_km", violation_message(F.col("taxi_id"), F.col("center_km")).alias("message")
    )


def alert_messages(traj: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """All alerts in one table: ``taxi_id, seq, kind, measure, message``.

    One pass over the trajectory emits up to two alerts per ping (a speeding
    leg and a geofence zone) through a generator, without a union that would
    scan the input twice.
    """
    speeding = F.when(
        F.col("speed_kmh") > F.lit(cfg.speed_limit_kmh),
        F.struct(
            F.lit("speeding").alias("kind"),
            F.col("speed_kmh").alias("measure"),
            speeding_message(F.col("taxi_id"), F.col("speed_kmh")).alias("message"),
        ),
    )
    zone = F.when(
        F.col("zone") == "warning",
        F.struct(
            F.lit("warning").alias("kind"),
            F.col("center_km").alias("measure"),
            warning_message(F.col("taxi_id"), F.col("center_km")).alias("message"),
        ),
    ).when(
        F.col("zone") == "violation",
        F.struct(
            F.lit("violation").alias("kind"),
            F.col("center_km").alias("measure"),
            violation_message(F.col("taxi_id"), F.col("center_km")).alias("message"),
        ),
    )
    candidates = traj.filter((F.col("speed_kmh") > F.lit(cfg.speed_limit_kmh)) | (F.col("zone") != "inside"))
    exploded = candidates.select("taxi_id", "seq", F.explode(F.array(speeding, zone)).alias("a")).filter(
        F.col("a").isNotNull()
    )
    return exploded.select("taxi_id", "seq", "a.kind", "a.measure", "a.message")


def alert_log(traj: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Labelled log lines: speeding and warning texts; violations are not logged."""
    return labelled(alert_messages(traj, cfg))


def labelled(alerts: DataFrame) -> DataFrame:
    """Log lines of an alert table: ``label, taxi_id, seq, message``, violations left out."""
    kept = alerts.filter(F.col("kind") != "violation")
    label = F.when(F.col("kind") == "speeding", F.lit(SPEEDING_LABEL)).otherwise(F.lit(LEAVING_AREA_LABEL))
    return kept.select(label.alias("label"), "taxi_id", "seq", "message")


def violation_messages(zoned: DataFrame) -> DataFrame:
    """Distinct violation texts; a parked violator yields one, a moving one many."""
    return (
        zoned.filter(F.col("zone") == "violation")
        .select("taxi_id", "center_km")
        .distinct()
        .withColumn("message", violation_message(F.col("taxi_id"), F.col("center_km")))
    )


def notification_feed(traj: DataFrame, cfg: FleetConfig = DEFAULT, staging: str | None = None) -> DataFrame:
    """The speeding feed, newest first, numbered from 1 and never trimmed.

    See :func:`number_feed`.  With ``staging`` the speeding events are written
    there first, so that numbering doesn't compute the trajectory twice.
    """
    events = speeding_events(traj, cfg)
    if staging is not None:
        events = overwrite(events, staging)
    return number_feed(events, cfg)


def number_feed(events: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Speeding events with their text, numbered from 1.

    Ordered by ``ts`` descending, then ``taxi_id`` ascending (byte order),
    then ``seq`` descending; a long feed is never funnelled through one task.
    """
    out = ranked(events, [], [F.col("ts").desc(), F.col("taxi_id").asc(), F.col("seq").desc()], name="position", cfg=cfg)
    message = speeding_message(F.col("taxi_id"), F.col("speed_kmh")).alias("message")
    return out.select("position", "taxi_id", "seq", "ts", "speed_kmh", message)
