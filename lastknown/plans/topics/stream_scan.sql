-- Every weather row, unchanged.
SELECT log_partition, log_offset, appended_at, sent_at, sensorid AS sensorID,
       temperature, humidity, wind_speed, raining, health, latitude, longitude
FROM weather_readings
