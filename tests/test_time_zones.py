"""Zoneless times give the same answers whatever the session time zone."""

import datetime as dt

from pyspark.sql import functions as F

from fleetpulse.functions.time import format_ts, strict_timestamp
from fleetpulse.operators.trajectory import trajectory
from fleetpulse.schemas import PINGS


def test_elapsed_and_formatting_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:10 does not exist on this date in New York (clocks jump at 02:00).
        rows = [
            ("X", 1, dt.datetime(2024, 3, 10, 1, 50, 0), 116.3972, 39.9163),
            ("X", 2, dt.datetime(2024, 3, 10, 2, 10, 0), 116.3972, 39.9263),
        ]
        traj = trajectory(spark.createDataFrame(rows, PINGS)).orderBy("seq").collect()
        assert traj[1].elapsed_s == 1200
        assert traj[1].ts == dt.datetime(2024, 3, 10, 2, 10, 0)
        text = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 10, 0),)], "ts timestamp_ntz").select(format_ts(F.col("ts")).alias("t"))
        assert text.first().t == "2024-03-10 02:10:00"
        parsed = spark.createDataFrame([("2024-03-10 02:30:00",)], "s string").select(strict_timestamp(F.col("s")).alias("t"))
        assert parsed.first().t == dt.datetime(2024, 3, 10, 2, 30, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
