-- The stations per latest health value.
WITH latest AS (
    SELECT sensorid AS sensorID,
           arg_max(health, (log_offset, log_partition)) AS health,
           arg_max(raining, (log_offset, log_partition)) AS raining,
           arg_max(humidity, (log_offset, log_partition)) AS humidity
    FROM weather_readings
    WHERE sensorid IS NOT NULL
    GROUP BY sensorid
)
SELECT health, count(*) AS stations, count(*) FILTER (raining) AS raining_stations, avg(humidity) AS mean_humidity
FROM latest
GROUP BY health
