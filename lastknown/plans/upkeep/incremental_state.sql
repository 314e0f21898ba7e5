-- The drones' latest values before a stop, and after all records.
SELECT 'stopped' AS stage, sensorid AS sensorID,
       arg_max(latitude, (log_offset, log_partition)) AS latitude,
       arg_max(longitude, (log_offset, log_partition)) AS longitude,
       arg_max(altitude, (log_offset, log_partition)) AS altitude
FROM drone_locations
WHERE sensorid IS NOT NULL AND appended_at < '2025-03-15'
GROUP BY sensorid
UNION ALL
SELECT 'resumed' AS stage, sensorid AS sensorID,
       arg_max(latitude, (log_offset, log_partition)) AS latitude,
       arg_max(longitude, (log_offset, log_partition)) AS longitude,
       arg_max(altitude, (log_offset, log_partition)) AS altitude
FROM drone_locations
WHERE sensorid IS NOT NULL
GROUP BY sensorid
