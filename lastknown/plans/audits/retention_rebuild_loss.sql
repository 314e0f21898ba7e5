-- The stations whose latest values are not all within the last seven days of the log.
WITH whole AS (
    SELECT sensorid AS sensorID,
           arg_max(temperature, (log_offset, log_partition)) AS temperature,
           arg_max(humidity, (log_offset, log_partition)) AS humidity,
           arg_max(wind_speed, (log_offset, log_partition)) AS wind_speed,
           arg_max(raining, (log_offset, log_partition)) AS raining,
           arg_max(health, (log_offset, log_partition)) AS health,
           arg_max(latitude, (log_offset, log_partition)) AS latitude,
           arg_max(longitude, (log_offset, log_partition)) AS longitude
    FROM weather_readings
    WHERE sensorid IS NOT NULL
    GROUP BY sensorid
), rebuilt AS (
    SELECT sensorid AS sensorID,
           arg_max(temperature, (log_offset, log_partition)) AS temperature,
           arg_max(humidity, (log_offset, log_partition)) AS humidity,
           arg_max(wind_speed, (log_offset, log_partition)) AS wind_speed,
           arg_max(raining, (log_offset, log_partition)) AS raining,
           arg_max(health, (log_offset, log_partition)) AS health,
           arg_max(latitude, (log_offset, log_partition)) AS latitude,
           arg_max(longitude, (log_offset, log_partition)) AS longitude
    FROM weather_readings
    WHERE sensorid IS NOT NULL AND appended_at >= (SELECT max(appended_at) FROM weather_readings) - INTERVAL 168 HOUR
    GROUP BY sensorid
)
SELECT w.sensorID, r.sensorID IS NULL AS sensor_lost,
       [name FOR name IN [
           CASE WHEN w.health IS DISTINCT FROM r.health THEN 'health' END,
           CASE WHEN w.humidity IS DISTINCT FROM r.humidity THEN 'humidity' END,
           CASE WHEN w.latitude IS DISTINCT FROM r.latitude THEN 'latitude' END,
           CASE WHEN w.longitude IS DISTINCT FROM r.longitude THEN 'longitude' END,
           CASE WHEN w.raining IS DISTINCT FROM r.raining THEN 'raining' END,
           CASE WHEN w.temperature IS DISTINCT FROM r.temperature THEN 'temperature' END,
           CASE WHEN w.wind_speed IS DISTINCT FROM r.wind_speed THEN 'wind_speed' END
       ] IF name IS NOT NULL] AS affected_columns
FROM whole w LEFT JOIN rebuilt r ON r.sensorID = w.sensorID
WHERE sensor_lost OR len(affected_columns) > 0
