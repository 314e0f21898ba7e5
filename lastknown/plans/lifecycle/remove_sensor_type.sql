-- What is stored for three types after the weather type has been removed.
WITH logs AS (
    SELECT 'drone_locations' AS sensor_type, count(DISTINCT sensorid) AS sensors,
           count(DISTINCT (log_partition, log_offset)) AS topic_records
    FROM drone_locations
    UNION ALL
    SELECT 'weather_readings' AS sensor_type, count(DISTINCT sensorid) AS sensors,
           count(DISTINCT (log_partition, log_offset)) AS topic_records
    FROM weather_readings
    UNION ALL
    SELECT 'cargo_telemetry' AS sensor_type, count(DISTINCT sensorid) AS sensors,
           count(DISTINCT (log_partition, log_offset)) AS topic_records
    FROM cargo_telemetry
)
SELECT sensor_type, sensor_type <> 'weather_readings' AS registered,
       CASE WHEN registered THEN sensors END AS table_rows, topic_records,
       (SELECT count(*) FROM schema_versions WHERE subject = sensor_type || '-value') AS schemas_kept
FROM logs
