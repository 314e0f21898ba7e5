-- The sensors that no request names, three times over.
WITH logs AS (
    SELECT 'drone_locations' AS sensor_type, sensorid, log_partition, log_offset, altitude FROM drone_locations
    UNION ALL BY NAME
    SELECT 'weather_readings' AS sensor_type, sensorid, log_partition, log_offset, temperature FROM weather_readings
    UNION ALL BY NAME
    SELECT 'cargo_telemetry' AS sensor_type, sensorid, log_partition, log_offset, battery_pct FROM cargo_telemetry
)
SELECT read_from, sensor_type, sensorid AS sensorID,
       arg_max(altitude, (log_offset, log_partition)) AS altitude,
       arg_max(temperature, (log_offset, log_partition)) AS temperature,
       arg_max(battery_pct, (log_offset, log_partition)) AS battery_pct
FROM logs ANTI JOIN erasure_requests USING (sensor_type, sensorid),
     (VALUES ('table'), ('changelog'), ('rebuilt')) places (read_from)
WHERE sensorid IS NOT NULL
GROUP BY read_from, sensor_type, sensorid
