-- Each station's last record, and its last record with a value in each column.
WITH records AS (
    SELECT DISTINCT * FROM weather_readings WHERE sensorid IS NOT NULL
)
SELECT log_partition, log_offset, sensorid AS sensorID,
       temperature, humidity, wind_speed, raining, health, latitude, longitude
FROM records
WINDOW later AS (
    PARTITION BY sensorid ORDER BY log_offset, log_partition ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
)
QUALIFY count(*) OVER later = 0
     OR (temperature IS NOT NULL AND count(temperature) OVER later = 0)
     OR (humidity IS NOT NULL AND count(humidity) OVER later = 0)
     OR (wind_speed IS NOT NULL AND count(wind_speed) OVER later = 0)
     OR (raining IS NOT NULL AND count(raining) OVER later = 0)
     OR (health IS NOT NULL AND count(health) OVER later = 0)
     OR (latitude IS NOT NULL AND count(latitude) OVER later = 0)
     OR (longitude IS NOT NULL AND count(longitude) OVER later = 0)
