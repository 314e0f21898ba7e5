-- The drone and weather tables at three stages. The weather type is removed before the last one.
WITH logs AS (
    SELECT 'drone_locations_materialized' AS table_name, * FROM drone_locations
    UNION ALL BY NAME
    SELECT 'weather_readings_materialized' AS table_name, * FROM weather_readings
)
SELECT stage, table_name, sensorid AS sensorID, true AS resolved,
       arg_max(latitude, (log_offset, log_partition)) AS latitude,
       arg_max(longitude, (log_offset, log_partition)) AS longitude,
       arg_max(altitude, (log_offset, log_partition)) AS altitude,
       arg_max(temperature, (log_offset, log_partition)) AS temperature,
       arg_max(health, (log_offset, log_partition)) AS health
FROM logs, (VALUES ('early'), ('current'), ('removed')) stages (stage)
WHERE sensorid IS NOT NULL
  AND (stage <> 'early' OR appended_at < '2025-03-15')
  AND (stage <> 'removed' OR table_name <> 'weather_readings_materialized')
GROUP BY stage, table_name, sensorid
UNION ALL BY NAME
SELECT 'removed' AS stage, 'weather_readings_materialized' AS table_name, false AS resolved
