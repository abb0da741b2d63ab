"""Decoding, encoding and retries of location messages."""

import datetime as dt

from fleetpulse.operators.trajectory import dedupe_pings
from fleetpulse.schemas import MESSAGES
from fleetpulse.sources import messages as msg
from fleetpulse.sources.tables import read_pings

T = dt.datetime(2024, 3, 5, 8, 0, 0)
GOOD = '{"timestamp": "2024-03-05 08:00:00", "longitude": 116.39721, "latitude": 39.9163, "taxi_id": "1507"}'

# Invented payloads, one per decoding rule.
PAYLOADS = [
    (GOOD, True),
    ('{"taxi_id": " 7 ", "latitude": 40, "longitude": -1, "timestamp": "2024-03-05 08:00:00", "extra": {"a": [1, 2]}}', True),
    ('{"timestamp": "2024-03-05 08:00:00", "longitude": 0, "latitude": 95.5, "taxi_id": "x"}', True),
    ('{"timestamp": "2024-03-05 08:00:00", "longitude": 116.3', False),
    ('{"timestamp": "2024-03-05 08:00:00", "latitude": 39.9, "taxi_id": "1"}', False),
    ('{"timestamp": "2024-03-05 08:00:00", "longitude": NaN, "latitude": 39.9, "taxi_id": "1"}', False),
    ('{"timestamp": "2024-03-05 08:00:00", "longitude": 1e999, "latitude": 39.9, "taxi_id": "1"}', False),
    ('{"timestamp": "2024-03-05 08:00:00", "longitude": "116.3", "latitude": 39.9, "taxi_id": "1"}', False),
    ('{"timestamp": "2024-03-05 08:00:00", "longitude": 116.3, "latitude": 39.9, "taxi_id": 1}', False),
    ('{"timestamp": "2024-03-05 08:00:00", "longitude": 116.3, "latitude": 39.9, "taxi_id": null}', False),
    ('{"timestamp": "2024-03-05 08:00:00", "longitude": 1, "latitude": 2, "taxi_id": "a", "taxi_id": "b"}', False),
    ('[{"timestamp": "2024-03-05 08:00:00", "longitude": 1, "latitude": 2, "taxi_id": "a"}]', False),
    ('{"timestamp": "2024-03-05T08:00:00", "longitude": 1, "latitude": 2, "taxi_id": "a"}', False),
    ('{"timestamp": "2024-02-30 08:00:00", "longitude": 1, "latitude": 2, "taxi_id": "a"}', False),
    ('{"timestamp": null, "longitude": 1, "latitude": 2, "taxi_id": "a"}', False),
    ("", False),
    ("plain text", False),
    (None, False),
]


def _messages(spark, payloads):
    rows = [
        (b"k", None if p is None else p.encode(), "taxi-locations", 0, i, T, 1)
        for i, p in enumerate(payloads)
    ]
    rows.append((None, b'{"timestamp": "2024-03-05 08:00:00", "longitude": 1, "latitude": 2, "taxi_id": "\xff"}'.replace(b"\\xff", b"\xff"), "taxi-locations", 1, 0, T, 1))
    return spark.createDataFrame(rows, MESSAGES)


def test_decode_rules(spark):
    decoded = {r.offset: r for r in msg.decode_messages(_messages(spark, [p for p, _ in PAYLOADS])).filter("partition = 0").collect()}
    for i, (payload, ok) in enumerate(PAYLOADS):
        assert decoded[i].accepted == ok, payload
        if not ok:
            assert decoded[i].taxi_id is None and decoded[i].longitude is None
    assert decoded[0].longitude == 116.39721 and decoded[0].ts == T
    assert decoded[1].taxi_id == " 7 " and decoded[1].latitude == 40.0
    invalid_utf8 = msg.decode_messages(_messages(spark, [])).filter("partition = 1").first()
    assert invalid_utf8.accepted is False


def test_accepted_and_rejected_partition_the_log(spark):
    decoded = msg.decode_messages(_messages(spark, [p for p, _ in PAYLOADS]))
    n = decoded.count()
    assert msg.accepted_locations(decoded).count() + msg.rejected_messages(decoded).count() == n


def test_encode_then_decode_gives_the_ping_back(spark, odd):
    pings = dedupe_pings(read_pings(spark, f"{odd}/pings.parquet"))
    encoded = msg.encode_messages(pings)
    as_log = encoded.selectExpr(
        "key", "value", "'taxi-locations' AS topic", "0 AS partition", "seq AS offset", "current_timestamp() AS timestamp", "1 AS timestampType"
    )
    decoded = msg.decode_messages(as_log).selectExpr("offset AS seq", "accepted", "taxi_id", "ts", "longitude", "latitude")
    assert decoded.filter("NOT accepted").count() == 0
    back = decoded.drop("accepted").join(pings, ["seq", "taxi_id"], "left_anti")
    assert back.count() == 0
    # The wire format carries whole seconds, so a report recorded with a
    # fraction of a second comes back truncated to the second.
    mism = decoded.alias("d").join(pings.alias("p"), ["taxi_id", "seq"]).filter(
        "d.ts <> date_trunc('second', p.ts) OR d.longitude <> p.longitude OR d.latitude <> p.latitude"
    )
    assert mism.count() == 0
    key = encoded.filter("taxi_id = '0'").select("key").first().key
    assert bytes(key) == b"0"


def test_retries_group_exact_bytes(spark):
    rows = [
        (b"1", b"v", "taxi-locations", 0, 5, T, 1),
        (b"1", b"v", "taxi-locations", 0, 2, T + dt.timedelta(seconds=1), 1),
        (b"1", b"v", "taxi-locations", 1, 9, T, 1),
        (b"1", b"v ", "taxi-locations", 0, 7, T, 1),
        (None, b"v", "taxi-locations", 0, 8, T, 1),
        (None, b"v", "taxi-locations", 0, 10, T, 1),
    ]
    got = {(None if r.key is None else bytes(r.key), bytes(r.value)): r for r in msg.retried_messages(spark.createDataFrame(rows, MESSAGES)).collect()}
    assert set(got) == {(b"1", b"v"), (None, b"v")}
    assert (got[(b"1", b"v")].copies, got[(b"1", b"v")].first_partition, got[(b"1", b"v")].first_offset) == (3, 0, 5)
    assert got[(None, b"v")].copies == 2
