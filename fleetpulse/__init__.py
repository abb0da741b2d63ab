"""fleetpulse: taxi fleet monitoring on Spark, over stored tables and live streams."""
