-- Each drone's latest values within each hour.
SELECT sensorid AS sensorID, date_trunc('hour', coalesce(sent_at, appended_at)) AS hour_start,
       arg_max(latitude, (log_offset, log_partition)) AS latitude,
       arg_max(longitude, (log_offset, log_partition)) AS longitude,
       arg_max(altitude, (log_offset, log_partition)) AS altitude
FROM drone_locations
WHERE sensorid IS NOT NULL
GROUP BY sensorid, hour_start
