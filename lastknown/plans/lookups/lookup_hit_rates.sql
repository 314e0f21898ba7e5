-- Requests per type and day, by whether their sensor had reported by then.
WITH sightings AS (
    SELECT 'drone_locations' AS sensor_type, sensorid, appended_at FROM drone_locations
    UNION ALL
    SELECT 'weather_readings' AS sensor_type, sensorid, appended_at FROM weather_readings
    UNION ALL
    SELECT 'cargo_telemetry' AS sensor_type, sensorid, appended_at FROM cargo_telemetry
), sensors AS (
    SELECT sensor_type, sensorid, min(appended_at) AS first_seen FROM sightings GROUP BY ALL
)
SELECT sensor_type, requested_at::DATE AS requested_on, count(*) AS requests,
       count(*) FILTER (first_seen <= requested_at) AS hits,
       count(*) FILTER (first_seen > requested_at) AS too_early,
       count(*) FILTER (first_seen IS NULL) AS unknown_ids
FROM (SELECT DISTINCT * FROM lookup_requests) LEFT JOIN sensors USING (sensor_type, sensorid)
WHERE sensor_type IN ('drone_locations', 'weather_readings', 'cargo_telemetry')
GROUP BY ALL
