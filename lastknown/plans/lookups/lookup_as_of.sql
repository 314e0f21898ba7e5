-- Each request for a drone with the latest values among the records appended by then.
WITH states AS (
    SELECT DISTINCT sensorid, appended_at,
           arg_max(latitude, (log_offset, log_partition)) OVER seen AS latitude,
           arg_max(longitude, (log_offset, log_partition)) OVER seen AS longitude,
           arg_max(altitude, (log_offset, log_partition)) OVER seen AS altitude
    FROM drone_locations
    WHERE sensorid IS NOT NULL
    WINDOW seen AS (PARTITION BY sensorid ORDER BY appended_at)
), requests AS (
    SELECT DISTINCT * FROM lookup_requests WHERE sensor_type = 'drone_locations'
)
SELECT request_id, r.sensorid AS sensorID, s.sensorid IS NOT NULL AS found, latitude, longitude, altitude
FROM requests r ASOF LEFT JOIN states s ON s.sensorid = r.sensorid AND r.requested_at >= s.appended_at
