"""Column expressions shared by batch and streaming jobs."""

from fleetpulse.functions.geo import center_km, haversine_km
from fleetpulse.functions.text import (
    is_plain_decimal,
    number_text,
    speeding_message,
    violation_message,
    warning_message,
)
from fleetpulse.functions.time import epoch_seconds_ntz, format_ts, seconds_between, strict_timestamp

__all__ = [
    "center_km",
    "epoch_seconds_ntz",
    "format_ts",
    "haversine_km",
    "is_plain_decimal",
    "number_text",
    "seconds_between",
    "speeding_message",
    "strict_timestamp",
    "violation_message",
    "warning_message",
]
