-- Each station's latest values, and the first and last batch with a record of it.
WITH batches AS (
    SELECT *, (appended_at >= '2025-03-11')::INTEGER + (appended_at >= '2025-03-21')::INTEGER AS batch
    FROM weather_readings
)
SELECT sensorid AS sensorID,
       arg_max(temperature, (log_offset, log_partition)) AS temperature,
       arg_max(humidity, (log_offset, log_partition)) AS humidity,
       arg_max(wind_speed, (log_offset, log_partition)) AS wind_speed,
       arg_max(raining, (log_offset, log_partition)) AS raining,
       arg_max(health, (log_offset, log_partition)) AS health,
       arg_max(latitude, (log_offset, log_partition)) AS latitude,
       arg_max(longitude, (log_offset, log_partition)) AS longitude,
       min(batch) AS first_batch, max(batch) AS last_batch
FROM batches
WHERE sensorid IS NOT NULL
GROUP BY sensorid
