"""Queries without reference SQL, checked against plain-Python versions over the odd tables."""

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

from fleetpulse.plans import batch, ingest

TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\Z")
PLAIN = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?\Z")


def _time(text):
    if text is None or not TIME.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _lines(files):
    for path, content in files:
        if not path.endswith(".txt"):
            continue
        name = path.rsplit("/", 1)[-1][: -len(".txt")]
        for i, raw in enumerate(content.split("\n")):
            line = raw[:-1] if raw.endswith("\r") else raw
            if line.strip() == "" and re.fullmatch(r"\s*", line):
                continue
            f = line.split(",")
            ok = len(f) == 4 and _time(f[1]) is not None and PLAIN.match(f[2]) and PLAIN.match(f[3])
            yield path, i + 1, name, line, bool(ok), (_time(f[1]) if ok else None), (float(f[2]) if ok else None), (float(f[3]) if ok else None)


def test_track_rules_match_python(spark, odd):
    t = pq.read_table(f"{odd}/track_files.parquet").to_pydict()
    expected = {(p, n): (name, ok, ts, lon, lat) for p, n, name, _, ok, ts, lon, lat in _lines(zip(t["path"], t["content"]))}
    got = {
        (r.path, r.line_no): (r.taxi_id if r.accepted else None, r.accepted, r.ts, r.longitude, r.latitude)
        for r in batch.scan_tolerant(spark, odd).collect()
    }
    exp = {k: (v[0] if v[1] else None, v[1], v[2], v[3], v[4]) for k, v in expected.items()}
    assert got == exp
    report = {r.path: (r.lines, r.accepted) for r in batch.track_file_report(spark, odd).collect()}
    for path in {k[0] for k in exp} | {p for p in t["path"] if p.endswith(".txt")}:
        lines = [v for k, v in exp.items() if k[0] == path]
        assert report[path] == (len(lines), sum(1 for v in lines if v[1]))


def test_track_seq_matches_python(spark, odd):
    t = pq.read_table(f"{odd}/track_files.parquet").to_pydict()
    rows = [(name, ts, p, n) for p, n, name, _, ok, ts, _, _ in _lines(zip(t["path"], t["content"])) if ok]
    expected = {}
    for name in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == name), key=lambda r: (r[1], r[2].encode(), r[3]))
        for i, r in enumerate(mine):
            expected[(name, i + 1)] = (r[2], r[3])
    got = {(r.taxi_id, r.seq): (r.path, r.line_no) for r in batch.order_by_time(spark, odd).collect()}
    assert got == expected
    loaded = ingest.load_track_files(spark, odd)
    assert loaded.count() == len(expected)


def _accepts(value):
    if value is None:
        return None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None

    def no_repeats(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated name")
        return dict(pairs)

    try:
        obj = json.loads(text, object_pairs_hook=no_repeats, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, dict):
        return None
    ts, lon, lat, tid = obj.get("timestamp"), obj.get("longitude"), obj.get("latitude"), obj.get("taxi_id")

    def number(x):
        return isinstance(x, (int, float)) and not isinstance(x, bool) and math.isfinite(float(x))

    if not (isinstance(ts, str) and _time(ts) and number(lon) and number(lat) and isinstance(tid, str)):
        return None
    return tid, _time(ts), float(lon), float(lat)


def test_message_rules_match_python(spark, odd):
    t = pq.read_table(f"{odd}/location_messages.parquet").to_pydict()
    expected = {(p, o): _accepts(v) for p, o, v in zip(t["partition"], t["offset"], t["value"])}
    got = {
        (r.partition, r.offset): ((r.taxi_id, r.ts, r.longitude, r.latitude) if r.accepted else None)
        for r in batch.decode_messages(spark, odd).collect()
    }
    assert got.keys() == expected.keys()
    bad = [(k, got[k], expected[k]) for k in got if got[k] != expected[k]]
    assert not bad, bad[:5]
    rejects = batch.message_rejects(spark, odd).count()
    assert rejects == sum(1 for v in expected.values() if v is None)
    assert ingest.ingest_location_log(spark, odd).count() == len(expected) - rejects


def test_retries_match_python(spark, odd):
    t = pq.read_table(f"{odd}/location_messages.parquet").to_pydict()
    groups = {}
    for k, v, ts, p, o in zip(t["key"], t["value"], t["timestamp"], t["partition"], t["offset"]):
        groups.setdefault((k, v), []).append((ts, p, o))
    expected = {kv: (len(m), min(m)[1], min(m)[2]) for kv, m in groups.items() if len(m) > 1}
    got = {
        (None if r.key is None else bytes(r.key), None if r.value is None else bytes(r.value)): (r.copies, r.first_partition, r.first_offset)
        for r in batch.retried_messages(spark, odd).collect()
    }
    assert got == expected


def test_approximate_queries_and_payload(spark, odd):
    exact = batch.fleet_size(spark, odd).first().currently_driving
    est = batch.approx_fleet_size(spark, odd).first().taxis_estimate
    assert abs(est - exact) <= 0.05 * exact
    speeds = {}
    for r in batch.speed(spark, odd).collect():
        speeds.setdefault(r.taxi_id, []).append(r.speed_kmh)
    for r in batch.approx_speed_percentiles(spark, odd).collect():
        values = sorted(speeds[r.taxi_id])
        n = len(values)
        assert r.samples == n
        for q, got in ((0.5, r.p50_kmh), (0.95, r.p95_kmh)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            target = math.ceil(q * n)
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n), (r.taxi_id, q)
    snap = batch.dashboard_snapshot(spark, odd).first()
    payload = json.loads(batch.dashboard_payload(spark, odd).first().payload)
    assert set(payload) == {"currently_driving", "total_distance", "area_violations", "speeding_incidents", "leaving_area_warnings"}
    assert payload["currently_driving"] == snap.currently_driving
    assert payload["total_distance"] == snap.total_distance
    assert payload["area_violations"] == snap.area_violations
    assert payload["speeding_incidents"] == snap.speeding_incidents
