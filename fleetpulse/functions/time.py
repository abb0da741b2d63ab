"""Zone-independent handling of the wall-clock times devices report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly 19 characters: yyyy-MM-dd HH:mm:ss with ASCII digits.
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def strict_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` into TIMESTAMP_NTZ, null for anything else.

    The shape check rejects ISO ``T`` forms, zones, short forms and padding;
    the cast then rejects impossible dates and times (30 February, hour 24).
    Both steps ignore the session time zone.
    """
    return F.when(text.rlike(TIME_SHAPE), text.try_cast("timestamp_ntz"))


def seconds_between(earlier: Column, later: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, negative when ``later`` is before."""
    return (later - earlier).cast("interval second").cast("long")


def epoch_seconds_ntz(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zoneless timestamp."""
    return seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def format_ts(ts: Column) -> Column:
    """Render a zoneless timestamp as ``yyyy-MM-dd HH:mm:ss`` (fractions of a second dropped).

    The text comes from the zoneless cast rather than ``date_format``, which
    would pass through the session time zone and move wall-clock times that
    do not exist in that zone (a spring-forward hour).
    """
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)


def micros_ntz(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zoneless timestamp."""
    since = (ts - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("interval second")
    return (since.cast("decimal(18,6)") * 1_000_000).cast("long")


def utc_hour(ts: Column) -> Column:
    """Start of the UTC clock hour of a timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
