-- Each drone's last record.
SELECT sensorid AS sensorID, log_partition, log_offset, latitude, longitude, altitude
FROM drone_locations
WHERE sensorid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensorid ORDER BY log_offset DESC, log_partition DESC) = 1
