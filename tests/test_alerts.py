"""Alert rows match the reference SQL, and every alert text reads back its exact measure."""

import re

from fleetpulse.plans import batch, batch_sql
from tests.helpers import assert_same, duck

SPEEDING = re.compile(r"^Warning: Taxi ID (.*) is speeding at (\S+) km/h\.$", re.S)
WARNING = re.compile(r"^Warning: Taxi ID (.*) is leaving the inner area\. Current distance: (\S+) km\.$", re.S)
VIOLATION = re.compile(r"^Violation: Taxi ID (.*) has left the outer area\. Current distance: (\S+) km\.$", re.S)


def _reads_back(rows, pattern, measure):
    for r in rows:
        m = pattern.match(r.message)
        assert m, r.message
        assert m.group(1) == r.taxi_id
        assert float(m.group(2)) == getattr(r, measure), (r.message, getattr(r, measure))


def test_zone_alerts(spark, odd):
    for name, zone, pattern in (("area_warnings", "warning", WARNING), ("area_violations", "violation", VIOLATION)):
        got = getattr(batch, name)(spark, odd)
        sql = batch_sql.TRAJECTORY_CTE + f"SELECT taxi_id, seq, ts, center_km FROM traj WHERE zone = '{zone}'"
        assert_same(got.drop("message"), duck(odd, sql), ["taxi_id", "seq"])
        _reads_back(got.collect(), pattern, "center_km")


def test_alert_messages(spark, odd):
    got = batch.alert_messages(spark, odd)
    sql = batch_sql.TRAJECTORY_CTE + """
        SELECT taxi_id, seq, 'speeding' AS kind, speed_kmh AS measure FROM traj WHERE speed_kmh > 50
        UNION ALL SELECT taxi_id, seq, zone AS kind, center_km AS measure FROM traj WHERE zone <> 'inside'
    """
    assert_same(got.drop("message"), duck(odd, sql), ["taxi_id", "seq", "kind"])
    rows = got.collect()
    patterns = {"speeding": SPEEDING, "warning": WARNING, "violation": VIOLATION}
    for kind, pattern in patterns.items():
        _reads_back([r for r in rows if r.kind == kind], pattern, "measure")


def test_violation_messages_and_alert_log(spark, odd):
    got = batch.violation_messages(spark, odd)
    sql = batch_sql.TRAJECTORY_CTE + "SELECT DISTINCT taxi_id, center_km FROM traj WHERE zone = 'violation'"
    assert_same(got.drop("message"), duck(odd, sql), ["taxi_id", "center_km"])
    _reads_back(got.collect(), VIOLATION, "center_km")
    log = batch.alert_log_sink(spark, odd)
    labels = {r.label for r in log.select("label").distinct().collect()}
    assert labels == {"Speeding Notification", "Leaving Area Notification"}
    alerts = batch.alert_messages(spark, odd)
    assert log.count() == alerts.filter("kind <> 'violation'").count()
