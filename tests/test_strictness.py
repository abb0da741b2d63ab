"""Times, numbers and payloads with something after them are rejected. The payloads are made up for the test."""

from pyspark.sql import functions as F

from fleetpulse.functions.text import is_plain_decimal
from fleetpulse.functions.time import strict_timestamp
from fleetpulse.sources.messages import decode_messages

GOOD = '{"timestamp": "2024-03-05 08:00:00", "longitude": 116.4, "latitude": 39.9, "taxi_id": "7"}'


def test_no_line_break_may_follow_a_time_or_number(spark):
    ends = ["", "\n", "\r", " ", "\u0085"]
    rows = spark.createDataFrame([(i, "2024-03-05 08:00:00" + e, "39.9" + e) for i, e in enumerate(ends)], "i int, t string, n string")
    found = rows.select("i", strict_timestamp(F.col("t")).isNotNull().alias("t"), is_plain_decimal(F.col("n")).alias("n"))
    assert {(r.i, r.t, r.n) for r in found.collect()} == {(0, True, True)} | {(i, False, False) for i in range(1, 5)}


def test_a_payload_is_one_object_and_nothing_else(spark):
    tails = ["", " \n", " xyz", GOOD, "}", "," + GOOD, "]", ',"x"]', "\x00"]
    rows = [(None, bytearray((GOOD + x).encode()), "t", 0, i) for i, x in enumerate(tails)]
    log = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long").withColumn("timestamp", F.current_timestamp())
    assert {r.offset for r in decode_messages(log).where("accepted").collect()} == {0, 1}
