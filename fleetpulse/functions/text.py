"""Alert wording and strict number spelling checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sign, digits and an optional fraction; no spaces, exponent, NaN or infinity.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def is_plain_decimal(text: Column) -> Column:
    """True when ``text`` is a plain decimal number such as ``-116.39721``."""
    return F.coalesce(text.rlike(PLAIN_DECIMAL), F.lit(False))


def number_text(x: Column) -> Column:
    """Spell a double so that it reads back as exactly the same double."""
    return x.cast("string")


def speeding_message(taxi_id: Column, speed_kmh: Column) -> Column:
    """Alert text for a speeding leg."""
    return F.concat(F.lit("Warning: Taxi ID "), taxi_id, F.lit(" is speeding at "), number_text(speed_kmh), F.lit(" km/h."))


def warning_message(taxi_id: Column, center_km: Column) -> Column:
    """Alert text for a ping in the warning ring."""
    return F.concat(
        F.lit("Warning: Taxi ID "),
        taxi_id,
        F.lit(" is leaving the inner area. Current distance: "),
        number_text(center_km),
        F.lit(" km."),
    )


def violation_message(taxi_id: Column, center_km: Column) -> Column:
    """Alert text for a ping beyond the outer radius."""
    return F.concat(
        F.lit("Violation: Taxi ID "),
        taxi_id,
        F.lit(" has left the outer area. Current distance: "),
        number_text(center_km),
        F.lit(" km."),
    )
