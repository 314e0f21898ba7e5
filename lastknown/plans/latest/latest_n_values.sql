-- Each station's last five values of three columns, oldest first.
WITH records AS (
    SELECT DISTINCT * FROM weather_readings WHERE sensorid IS NOT NULL
)
SELECT sensorid AS sensorID,
       coalesce((list(temperature ORDER BY log_offset, log_partition) FILTER (temperature IS NOT NULL))[-5:], [])
           AS temperatures,
       coalesce((list(humidity ORDER BY log_offset, log_partition) FILTER (humidity IS NOT NULL))[-5:], [])
           AS humidities,
       coalesce((list(health ORDER BY log_offset, log_partition) FILTER (health IS NOT NULL))[-5:], [])
           AS healths
FROM records
GROUP BY sensorid
