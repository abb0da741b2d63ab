"""Small hand-made inputs used across the tests."""

from __future__ import annotations

import datetime as dt

from fleetpulse.schemas import PINGS


def t(hms: str) -> dt.datetime:
    return dt.datetime.fromisoformat("2024-01-01 " + hms)


# Thirteen pings covering every leg status and zone; all movement is along one
# meridian so each leg is 111.19493 km per degree of latitude.
TRAJECTORY_ROWS = [
    ("A", 1, t("08:00:00"), 116.3972, 39.9163),
    ("A", 2, t("08:10:00"), 116.3972, 39.9663),
    ("A", 3, t("08:10:00"), 116.3972, 39.9663),
    ("A", 4, t("08:20:00"), 116.3972, 40.0663),
    ("A", 5, t("08:21:00"), 116.3972, 40.2163),
    ("A", 6, t("08:31:00"), 116.3972, 40.2163),
    ("A", 7, t("08:25:00"), 116.3972, 40.1163),
    ("A", 8, t("08:35:00"), 116.3972, 40.0163),
    ("B", 9, t("08:00:00"), 116.3972, 39.9163),
    ("C", 10, t("08:00:00"), 0.0, 0.0),
    ("C", 11, t("08:00:05"), 0.0, 0.0),
    ("D", 12, t("08:00:00"), 116.3972, 39.9163),
    ("D", 13, t("08:00:00"), 116.3972, 39.9263),
]

# Expected per ping: leg_km, speed_kmh, avg_speed_kmh, total_km, center_km, leg_status, zone.
TRAJECTORY_EXPECTED = {
    1: (None, None, None, 0.0, 0.0, "first", "inside"),
    2: (5.5597, 33.3585, 33.3585, 5.5597, 5.5597, "ok", "inside"),
    3: (0.0, None, None, 5.5597, 5.5597, "non_increasing_time", "inside"),
    4: (11.1195, 66.7170, 50.0377, 16.6792, 16.6792, "ok", "warning"),
    5: (16.6792, None, None, 33.3585, 33.3585, "implausible_speed", "violation"),
    6: (0.0, 0.0, 33.3585, 33.3585, 33.3585, "ok", "violation"),
    7: (11.1195, None, None, 44.4780, 22.2390, "non_increasing_time", "warning"),
    8: (11.1195, 66.7170, 41.6981, 55.5975, 11.1195, "ok", "inside"),
    9: (None, None, None, 0.0, 0.0, "first", "inside"),
    10: (None, None, None, 0.0, 12224.4854, "first", "violation"),
    11: (0.0, 0.0, 0.0, 0.0, 12224.4854, "ok", "violation"),
    12: (None, None, None, 0.0, 0.0, "first", "inside"),
    13: (1.1119, None, None, 1.1119, 1.1119, "non_increasing_time", "inside"),
}


def trajectory_pings(spark, with_replays: bool = False):
    rows = list(TRAJECTORY_ROWS)
    if with_replays:
        # Copies of already delivered reports (same taxi_id and seq).
        rows += [TRAJECTORY_ROWS[1], TRAJECTORY_ROWS[4], TRAJECTORY_ROWS[4], TRAJECTORY_ROWS[9]]
    return spark.createDataFrame(rows, PINGS)
