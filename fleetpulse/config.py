"""Settings of the fleet monitor, gathered in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FleetConfig:
    """Thresholds and tuning knobs shared by every job.

    The geofence, speed and distance constants define what the monitor
    reports; ``chunk_rows`` and ``max_broadcast_rows`` only change how the
    work is spread over a cluster, never the results.
    """

    # City centre the geofence is measured from, in degrees.
    center_lat: float = 39.9163
    center_lon: float = 116.3972
    # Geofence radii in km: beyond inner_km is a warning, beyond outer_km a violation.
    inner_km: float = 15.0
    outer_km: float = 30.0
    # A valid speed strictly above this limit is speeding, km/h.
    speed_limit_kmh: float = 50.0
    # A leg faster than this cap is a GPS glitch and yields no speed, km/h.
    max_speed_kmh: float = 300.0
    # Mean earth radius of the great-circle distance, km.
    earth_radius_km: float = 6371.0
    # Name of the location log.
    topic: str = "taxi-locations"
    # Ordered per-vehicle passes split any vehicle with more rows than this
    # into consecutive ranges of roughly this many rows, so that no single
    # task sorts a whole busy vehicle.
    chunk_rows: int = 2_000_000
    # Largest row count of a key table that is shipped to every executor.
    max_broadcast_rows: int = 1_000_000
    # Up to this many hot keys are tested by a hash-set membership inside the
    # plan instead of a join (keeps the plan join-free so its shuffle is reused).
    max_inline_keys: int = 10_000
    # Folders that the live trajectory spreads its vehicles over; late reports
    # read only those of their vehicles.  Fixed for the life of the tables.
    history_buckets: int = 32


DEFAULT = FleetConfig()
