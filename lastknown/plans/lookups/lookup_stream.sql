-- Each request with its outcome and one latest value of its sensor.
WITH latest AS (
    SELECT 'drone_locations' AS sensor_type, sensorid AS sensorID,
           arg_max(altitude, (log_offset, log_partition)) AS altitude
    FROM drone_locations
    WHERE sensorid IS NOT NULL
    GROUP BY sensorid
    UNION ALL BY NAME
    SELECT 'weather_readings' AS sensor_type, sensorid AS sensorID,
           arg_max(temperature, (log_offset, log_partition)) AS temperature
    FROM weather_readings
    WHERE sensorid IS NOT NULL
    GROUP BY sensorid
    UNION ALL BY NAME
    SELECT 'cargo_telemetry' AS sensor_type, sensorid AS sensorID,
           arg_max(battery_pct, (log_offset, log_partition)) AS battery_pct
    FROM cargo_telemetry
    WHERE sensorid IS NOT NULL
    GROUP BY sensorid
)
SELECT request_id, r.sensor_type, r.sensorid AS sensorID,
       CASE WHEN l.sensorID IS NOT NULL THEN 'found'
            WHEN r.sensor_type IN ('drone_locations', 'weather_readings', 'cargo_telemetry') THEN 'no_rows'
            ELSE 'unknown_type' END AS outcome,
       altitude, temperature, battery_pct
FROM (SELECT DISTINCT * FROM lookup_requests) r
LEFT JOIN latest l ON l.sensor_type = r.sensor_type AND l.sensorID = r.sensorid
