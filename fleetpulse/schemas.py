"""Explicit schemas of the tables the monitor reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Typed location reports, one row per report as received.
PINGS = T.StructType(
    [
        T.StructField("taxi_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
    ]
)
PING_COLUMNS = [f.name for f in PINGS.fields]

# The same reports in the order a stream consumer gets them, late and repeated ones included.
PING_DELIVERIES = T.StructType([T.StructField("delivery_id", T.LongType()), *PINGS.fields])

# The location log as a consumer receives it (the columns of Spark's Kafka source).
MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Uploaded track files, one row per file.
TRACK_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

# Columns of the per-ping trajectory table.
ENRICHED_COLUMNS = [
    "taxi_id",
    "seq",
    "ts",
    "longitude",
    "latitude",
    "elapsed_s",
    "leg_km",
    "leg_status",
    "speed_kmh",
    "avg_speed_kmh",
    "total_km",
    "center_km",
    "zone",
]

# Columns of the per-vehicle serving summary.
SUMMARY_COLUMNS = [
    "taxi_id",
    "pings",
    "last_seq",
    "last_ts",
    "last_latitude",
    "last_longitude",
    "latest_speed_kmh",
    "avg_speed_kmh",
    "total_km",
    "speeding_legs",
    "warning_pings",
    "violation_pings",
]

# Columns of the dashboard row.
DASHBOARD_COLUMNS = [
    "currently_driving",
    "total_distance",
    "area_violations",
    "speeding_incidents",
    "leaving_area_warnings",
]
