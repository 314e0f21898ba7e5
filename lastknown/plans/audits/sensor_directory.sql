-- Every ID with its types, and the number of IDs that differ from it only in case or padding.
WITH sightings AS (
    SELECT 'drone_locations' AS sensor_type, sensorid, appended_at FROM drone_locations
    UNION ALL
    SELECT 'weather_readings' AS sensor_type, sensorid, appended_at FROM weather_readings
    UNION ALL
    SELECT 'cargo_telemetry' AS sensor_type, sensorid, appended_at FROM cargo_telemetry
)
SELECT sensorid AS sensorID, list_sort(list(DISTINCT sensor_type)) AS sensor_types,
       min(appended_at) AS first_seen, max(appended_at) AS last_seen,
       count(*) OVER (
           PARTITION BY translate(trim(sensorid, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
       ) - 1 AS lookalikes
FROM sightings
WHERE sensorid IS NOT NULL
GROUP BY sensorid
