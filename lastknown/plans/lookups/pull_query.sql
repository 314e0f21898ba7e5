-- One drone's latest values.
SELECT sensorid AS sensorID,
       arg_max(latitude, (log_offset, log_partition)) AS latitude,
       arg_max(longitude, (log_offset, log_partition)) AS longitude,
       arg_max(altitude, (log_offset, log_partition)) AS altitude
FROM drone_locations
WHERE sensorid = 'uav-patrol-01'
GROUP BY sensorid
