-- The latest values of three types, stacked.
SELECT 'drone_locations' AS sensor_type, sensorid AS sensorID,
       arg_max(latitude, (log_offset, log_partition)) AS latitude,
       arg_max(longitude, (log_offset, log_partition)) AS longitude,
       arg_max(altitude, (log_offset, log_partition)) AS altitude
FROM drone_locations
WHERE sensorid IS NOT NULL
GROUP BY sensorid
UNION ALL BY NAME
SELECT 'weather_readings' AS sensor_type, sensorid AS sensorID,
       arg_max(latitude, (log_offset, log_partition)) AS latitude,
       arg_max(longitude, (log_offset, log_partition)) AS longitude,
       arg_max(temperature, (log_offset, log_partition)) AS temperature,
       arg_max(health, (log_offset, log_partition)) AS health
FROM weather_readings
WHERE sensorid IS NOT NULL
GROUP BY sensorid
UNION ALL BY NAME
SELECT 'cargo_telemetry' AS sensor_type, sensorid AS sensorID,
       arg_max(load_kg, (log_offset, log_partition)) AS load_kg,
       arg_max(battery_pct, (log_offset, log_partition)) AS battery_pct
FROM cargo_telemetry
WHERE sensorid IS NOT NULL
GROUP BY sensorid
