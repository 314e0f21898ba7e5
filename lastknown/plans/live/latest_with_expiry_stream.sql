-- The latest values of each living station since its last silence of over 72 hours.
WITH paced AS (
    SELECT sensorid, appended_at, lag(appended_at) OVER (PARTITION BY sensorid ORDER BY appended_at) AS previous_at
    FROM weather_readings
), living AS (
    SELECT sensorid,
           max(appended_at) FILTER (previous_at IS NULL OR appended_at > previous_at + INTERVAL 72 HOUR) AS alive_since
    FROM paced
    GROUP BY sensorid
    HAVING max(appended_at) + INTERVAL 72 HOUR >= (SELECT max(appended_at) FROM weather_readings)
)
SELECT sensorid AS sensorID, alive_since,
       arg_max(temperature, (log_offset, log_partition)) AS temperature,
       arg_max(health, (log_offset, log_partition)) AS health,
       arg_max(latitude, (log_offset, log_partition)) AS latitude,
       arg_max(longitude, (log_offset, log_partition)) AS longitude
FROM weather_readings JOIN living USING (sensorid)
WHERE appended_at >= alive_since
GROUP BY sensorid, alive_since
