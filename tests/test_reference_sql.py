"""Every batch job with reference SQL returns what the SQL returns."""

import pytest

from fleetpulse.plans import batch, batch_sql
from tests.helpers import assert_same, duck

KEYS = {
    "enriched_pings": ["taxi_id", "seq"],
    "dedupe_pings": ["taxi_id", "seq"],
    "center_distance": ["taxi_id", "seq"],
    "geofence_zones": ["taxi_id", "seq"],
    "legs": ["taxi_id", "seq"],
    "leg_distance": ["taxi_id", "seq"],
    "forward_legs": ["taxi_id", "seq"],
    "plausible_speeds": ["taxi_id", "seq"],
    "speed": ["taxi_id", "seq"],
    "rejected_legs": ["taxi_id", "seq"],
    "running_avg_speed": ["taxi_id", "seq"],
    "running_distance": ["taxi_id", "seq"],
    "speeding_events": ["taxi_id", "seq"],
    "leg_status_counts": ["taxi_id", "leg_status"],
    "zone_counts": ["taxi_id", "zone"],
    "distance_by_leg_status": ["taxi_id", "leg_status"],
    "clean_fleet_distance": None,
    "latest_speed": ["taxi_id"],
    "latest_avg_speed": ["taxi_id"],
    "latest_distance": ["taxi_id"],
    "latest_location": ["taxi_id"],
    "seen_taxis": ["taxi_id"],
    "fleet_size": None,
    "fleet_distance": None,
    "speeding_taxis": ["taxi_id"],
    "speeding_count": None,
    "violating_taxis": ["taxi_id"],
    "violation_count": None,
    "warned_taxis": ["taxi_id"],
    "warning_count": None,
    "taxi_summary": ["taxi_id"],
    "dashboard_snapshot": None,
    "visible_locations": ["taxi_id"],
    "fleet_activity_hourly": ["hour"],
    "area_excursions": ["taxi_id", "first_seq"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    sql = getattr(batch_sql, name.upper() + "_SQL")
    got = getattr(batch, name)(spark, tables)
    assert_same(got, duck(tables, sql), KEYS[name])
