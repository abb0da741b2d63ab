"""Reference SQL (DuckDB dialect) for the batch jobs over ``pings``.

Each constant states, as a plain window-and-aggregate query over the raw
``pings`` table, what the job of the same name in :mod:`fleetpulse.plans.batch`
returns.  The tests run both and compare; these queries are single-node
statements of the semantics, not the way the jobs are executed.
"""

# Distinct pings, their previous ping by seq, leg and centre haversine terms,
# leg status and speed, then running distance and running mean speed.
TRAJECTORY_CTE = """
WITH p AS (
    SELECT taxi_id, seq, any_value(ts) AS ts, any_value(longitude) AS longitude, any_value(latitude) AS latitude
    FROM pings GROUP BY taxi_id, seq
), l AS (
    SELECT *,
        lag(seq) OVER w AS prev_seq, lag(ts) OVER w AS prev_ts,
        lag(longitude) OVER w AS prev_longitude, lag(latitude) OVER w AS prev_latitude
    FROM p WINDOW w AS (PARTITION BY taxi_id ORDER BY seq)
), h AS (
    SELECT *,
        CAST(trunc((epoch_us(ts) - epoch_us(prev_ts)) / 1000000.0) AS BIGINT) AS elapsed_s,
        pow(sin(radians(latitude - prev_latitude) / 2), 2)
            + cos(radians(prev_latitude)) * cos(radians(latitude)) * pow(sin(radians(longitude - prev_longitude) / 2), 2) AS a_leg,
        pow(sin(radians(latitude - 39.9163) / 2), 2)
            + cos(radians(39.9163)) * cos(radians(latitude)) * pow(sin(radians(longitude - 116.3972) / 2), 2) AS a_c
    FROM l
), k AS (
    SELECT *,
        CASE WHEN prev_seq IS NOT NULL THEN
            2 * 6371.0 * atan2(sqrt(CASE WHEN a_leg > 1 THEN 1 ELSE a_leg END), sqrt(1 - CASE WHEN a_leg > 1 THEN 1 ELSE a_leg END))
        END AS leg_km,
        2 * 6371.0 * atan2(sqrt(CASE WHEN a_c > 1 THEN 1 ELSE a_c END), sqrt(1 - CASE WHEN a_c > 1 THEN 1 ELSE a_c END)) AS center_km
    FROM h
), s AS (
    SELECT *, CASE WHEN elapsed_s > 0 THEN leg_km / (elapsed_s / 3600.0) END AS raw_speed_kmh FROM k
), st AS (
    SELECT *,
        CASE WHEN prev_seq IS NULL THEN 'first'
             WHEN elapsed_s <= 0 THEN 'non_increasing_time'
             WHEN NOT (raw_speed_kmh BETWEEN 0 AND 300) THEN 'implausible_speed'
             ELSE 'ok' END AS leg_status
    FROM s
), t AS (
    SELECT *,
        CASE WHEN leg_status = 'ok' THEN raw_speed_kmh END AS speed_kmh,
        CASE WHEN center_km > 30 THEN 'violation' WHEN center_km > 15 THEN 'warning' ELSE 'inside' END AS zone
    FROM st
), traj AS (
    SELECT *,
        sum(coalesce(leg_km, 0.0)) OVER r AS total_km,
        CASE WHEN leg_status = 'ok' THEN avg(speed_kmh) OVER r END AS avg_speed_kmh
    FROM t WINDOW r AS (PARTITION BY taxi_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), summary AS (
    SELECT taxi_id,
        count(*) AS pings,
        max(seq) AS last_seq,
        arg_max(ts, seq) AS last_ts,
        arg_max(latitude, seq) AS last_latitude,
        arg_max(longitude, seq) AS last_longitude,
        arg_max(speed_kmh, CASE WHEN leg_status = 'ok' THEN seq END) AS latest_speed_kmh,
        avg(speed_kmh) AS avg_speed_kmh,
        arg_max(total_km, seq) AS total_km,
        CAST(count(*) FILTER (WHERE speed_kmh > 50) AS BIGINT) AS speeding_legs,
        CAST(count(*) FILTER (WHERE zone = 'warning') AS BIGINT) AS warning_pings,
        CAST(count(*) FILTER (WHERE zone = 'violation') AS BIGINT) AS violation_pings
    FROM traj GROUP BY taxi_id
)
"""

ENRICHED_PINGS_SQL = TRAJECTORY_CTE + """
SELECT taxi_id, seq, ts, longitude, latitude, elapsed_s, leg_km, leg_status, speed_kmh, avg_speed_kmh,
       total_km, center_km, zone
FROM traj
"""

DEDUPE_PINGS_SQL = TRAJECTORY_CTE + "SELECT taxi_id, seq, ts, longitude, latitude FROM p"

CENTER_DISTANCE_SQL = TRAJECTORY_CTE + "SELECT taxi_id, seq, center_km FROM traj"

GEOFENCE_ZONES_SQL = TRAJECTORY_CTE + "SELECT taxi_id, seq, center_km, zone FROM traj"

LEGS_SQL = TRAJECTORY_CTE + """
SELECT taxi_id, seq, ts, prev_seq, prev_ts, prev_longitude, prev_latitude, elapsed_s FROM traj
"""

LEG_DISTANCE_SQL = TRAJECTORY_CTE + "SELECT taxi_id, seq, leg_km FROM traj WHERE prev_seq IS NOT NULL"

FORWARD_LEGS_SQL = TRAJECTORY_CTE + "SELECT taxi_id, seq, elapsed_s, leg_km FROM traj WHERE elapsed_s > 0"

PLAUSIBLE_SPEEDS_SQL = TRAJECTORY_CTE + "SELECT taxi_id, seq, raw_speed_kmh FROM traj WHERE leg_status = 'ok'"

SPEED_SQL = TRAJECTORY_CTE + "SELECT taxi_id, seq, ts, speed_kmh FROM traj WHERE leg_status = 'ok'"

REJECTED_LEGS_SQL = TRAJECTORY_CTE + """
SELECT taxi_id, seq, leg_status, elapsed_s, leg_km, raw_speed_kmh
FROM traj WHERE leg_status IN ('non_increasing_time', 'implausible_speed')
"""

RUNNING_AVG_SPEED_SQL = TRAJECTORY_CTE + "SELECT taxi_id, seq, avg_speed_kmh FROM traj WHERE leg_status = 'ok'"

RUNNING_DISTANCE_SQL = TRAJECTORY_CTE + "SELECT taxi_id, seq, total_km FROM traj"

SPEEDING_EVENTS_SQL = TRAJECTORY_CTE + "SELECT taxi_id, seq, ts, speed_kmh FROM traj WHERE speed_kmh > 50"

LEG_STATUS_COUNTS_SQL = TRAJECTORY_CTE + """
SELECT taxi_id, leg_status, CAST(count(*) AS BIGINT) AS legs FROM traj GROUP BY taxi_id, leg_status
"""

ZONE_COUNTS_SQL = TRAJECTORY_CTE + """
SELECT taxi_id, zone, CAST(count(*) AS BIGINT) AS pings FROM traj GROUP BY taxi_id, zone
"""

DISTANCE_BY_LEG_STATUS_SQL = TRAJECTORY_CTE + """
SELECT taxi_id, leg_status, CAST(count(*) AS BIGINT) AS legs, sum(leg_km) AS km
FROM traj WHERE leg_status <> 'first' GROUP BY taxi_id, leg_status
"""

CLEAN_FLEET_DISTANCE_SQL = TRAJECTORY_CTE + """
SELECT coalesce(sum(leg_km), 0.0) AS total_km,
       coalesce(sum(leg_km) FILTER (WHERE leg_status = 'ok'), 0.0) AS ok_km,
       coalesce(sum(leg_km) FILTER (WHERE leg_status IN ('non_increasing_time', 'implausible_speed')), 0.0) AS rejected_km
FROM traj
"""

LATEST_SPEED_SQL = TRAJECTORY_CTE + """
SELECT taxi_id, max(seq) AS seq, arg_max(speed_kmh, seq) AS speed_kmh FROM traj WHERE leg_status = 'ok' GROUP BY taxi_id
"""

LATEST_AVG_SPEED_SQL = TRAJECTORY_CTE + """
SELECT taxi_id, avg(speed_kmh) AS avg_speed_kmh, CAST(count(*) AS BIGINT) AS samples
FROM traj WHERE leg_status = 'ok' GROUP BY taxi_id
"""

LATEST_DISTANCE_SQL = TRAJECTORY_CTE + "SELECT taxi_id, total_km FROM summary"

LATEST_LOCATION_SQL = TRAJECTORY_CTE + """
SELECT taxi_id, last_seq AS seq, last_ts AS ts, last_latitude AS latitude, last_longitude AS longitude FROM summary
"""

SEEN_TAXIS_SQL = "SELECT DISTINCT taxi_id FROM pings"

FLEET_SIZE_SQL = "SELECT CAST(count(DISTINCT taxi_id) AS BIGINT) AS currently_driving FROM pings"

FLEET_DISTANCE_SQL = TRAJECTORY_CTE + "SELECT coalesce(sum(total_km), 0.0) AS total_distance FROM summary"

SPEEDING_TAXIS_SQL = TRAJECTORY_CTE + "SELECT DISTINCT taxi_id FROM traj WHERE speed_kmh > 50"

SPEEDING_COUNT_SQL = TRAJECTORY_CTE + "SELECT CAST(count(*) AS BIGINT) AS incidents FROM traj WHERE speed_kmh > 50"

VIOLATING_TAXIS_SQL = TRAJECTORY_CTE + "SELECT DISTINCT taxi_id FROM traj WHERE zone = 'violation'"

VIOLATION_COUNT_SQL = TRAJECTORY_CTE + "SELECT CAST(count(*) AS BIGINT) AS incidents FROM traj WHERE zone = 'violation'"

WARNED_TAXIS_SQL = TRAJECTORY_CTE + "SELECT DISTINCT taxi_id FROM traj WHERE zone = 'warning'"

WARNING_COUNT_SQL = TRAJECTORY_CTE + "SELECT CAST(count(*) AS BIGINT) AS incidents FROM traj WHERE zone = 'warning'"

TAXI_SUMMARY_SQL = TRAJECTORY_CTE + "SELECT * FROM summary"

DASHBOARD_SNAPSHOT_SQL = TRAJECTORY_CTE + """
SELECT CAST(count(*) AS BIGINT) AS currently_driving,
       coalesce(sum(total_km), 0.0) AS total_distance,
       coalesce(list_sort(list(taxi_id) FILTER (WHERE violation_pings > 0)), []) AS area_violations,
       coalesce(list_sort(list(taxi_id) FILTER (WHERE speeding_legs > 0)), []) AS speeding_incidents,
       coalesce(list_sort(list(taxi_id) FILTER (WHERE warning_pings > 0)), []) AS leaving_area_warnings
FROM summary
"""

VISIBLE_LOCATIONS_SQL = TRAJECTORY_CTE + """
SELECT taxi_id, last_latitude AS latitude, last_longitude AS longitude, last_ts AS ts
FROM summary WHERE violation_pings = 0
"""

FLEET_ACTIVITY_HOURLY_SQL = TRAJECTORY_CTE + """
SELECT date_trunc('hour', ts) AS hour, count(DISTINCT taxi_id) AS taxis, count(*) AS pings,
       coalesce(sum(leg_km), 0.0) AS km,
       count(*) FILTER (WHERE speed_kmh > 50) AS speeding_legs,
       count(*) FILTER (WHERE zone = 'warning') AS warning_pings,
       count(*) FILTER (WHERE zone = 'violation') AS violation_pings
FROM traj GROUP BY 1
"""

AREA_EXCURSIONS_SQL = TRAJECTORY_CTE + """
, r AS (
    SELECT *, count(*) FILTER (WHERE zone <> 'violation') OVER (PARTITION BY taxi_id ORDER BY seq) AS run,
           max(seq) OVER (PARTITION BY taxi_id) AS end_seq
    FROM traj
)
SELECT taxi_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS pings, arg_min(ts, seq) AS first_ts,
       arg_max(ts, seq) AS last_ts, max(center_km) AS max_center_km, any_value(end_seq) > max(seq) AS returned
FROM r WHERE zone = 'violation' GROUP BY taxi_id, run
"""

TRAFFIC_SPEEDS_SQL = TRAJECTORY_CTE + """, speeds AS (
    SELECT CAST(floor(latitude * 100) AS BIGINT) AS cell_lat, CAST(floor(longitude * 100) AS BIGINT) AS cell_lon,
           CAST(hour(ts) AS INTEGER) AS hour, taxi_id, speed_kmh
    FROM traj WHERE leg_status = 'ok'
), usual AS (
    SELECT cell_lat, cell_lon, median(speed_kmh) AS usual_kmh FROM speeds GROUP BY ALL
)
SELECT cell_lat, cell_lon, hour, count(*) AS legs, count(DISTINCT taxi_id) AS taxis, median(speed_kmh) AS median_kmh, usual_kmh
FROM speeds JOIN usual USING (cell_lat, cell_lon) GROUP BY cell_lat, cell_lon, hour, usual_kmh
"""
