-- What a second manager finds and consumes. It removes the weather type.
WITH logs AS (
    SELECT 'drone_locations' AS sensor_type, sensorid, log_partition, log_offset, appended_at FROM drone_locations
    UNION ALL BY NAME
    SELECT 'weather_readings' AS sensor_type, sensorid, log_partition, log_offset, appended_at FROM weather_readings
    UNION ALL BY NAME
    SELECT 'cargo_telemetry' AS sensor_type, sensorid, log_partition, log_offset, appended_at FROM cargo_telemetry
), marked AS (
    SELECT *, sensor_type = 'weather_readings' AS is_removed, appended_at < '2025-03-21' AS is_early FROM logs
)
SELECT sensor_type,
       count(DISTINCT sensorid) FILTER (is_early) AS rows_found,
       CASE WHEN NOT is_removed THEN count(DISTINCT sensorid) END AS rows_now,
       count(DISTINCT (log_partition, log_offset)) FILTER (NOT is_early AND NOT is_removed) AS records_resumed,
       count(DISTINCT (log_partition, log_offset)) AS topic_records,
       CASE WHEN is_removed THEN 0::BIGINT END AS leftover_files
FROM marked
GROUP BY sensor_type, is_removed
