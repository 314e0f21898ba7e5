-- The record behind each current value of each station.
WITH records AS (
    SELECT *, row_number() OVER (PARTITION BY sensorid ORDER BY log_offset DESC, log_partition DESC) - 1 AS since
    FROM (SELECT DISTINCT * FROM weather_readings WHERE sensorid IS NOT NULL)
), filled AS (
    SELECT *, unnest([
        CASE WHEN temperature IS NOT NULL THEN 'temperature' END,
        CASE WHEN humidity IS NOT NULL THEN 'humidity' END,
        CASE WHEN wind_speed IS NOT NULL THEN 'wind_speed' END,
        CASE WHEN raining IS NOT NULL THEN 'raining' END,
        CASE WHEN health IS NOT NULL THEN 'health' END,
        CASE WHEN latitude IS NOT NULL THEN 'latitude' END,
        CASE WHEN longitude IS NOT NULL THEN 'longitude' END
    ]) AS column_name
    FROM records
)
SELECT sensorid AS sensorID, column_name, log_partition, log_offset, appended_at, since AS records_since,
       (epoch_us((SELECT max(appended_at) FROM weather_readings)) - epoch_us(appended_at)) // 1000000 AS age_seconds
FROM filled
WHERE column_name IS NOT NULL
QUALIFY since = min(since) OVER (PARTITION BY sensorid, column_name)
