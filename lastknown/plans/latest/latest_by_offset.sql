-- Each drone's latest values. arg_max skips nulls.
SELECT sensorid AS sensorID,
       arg_max(latitude, (log_offset, log_partition)) AS latitude,
       arg_max(longitude, (log_offset, log_partition)) AS longitude,
       arg_max(altitude, (log_offset, log_partition)) AS altitude
FROM drone_locations
WHERE sensorid IS NOT NULL
GROUP BY sensorid
