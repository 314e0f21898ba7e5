-- How many records and sensors fill each column of each type.
WITH cells AS (
    FROM (
        SELECT 'drone_locations' AS sensor_type, sensorid, log_offset, log_partition,
               COLUMNS(* EXCLUDE (log_offset, log_partition, appended_at, sent_at, sensorid)) IS NOT NULL
        FROM drone_locations
    ) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (sensor_type, sensorid, log_offset, log_partition))))
    UNION ALL
    FROM (
        SELECT 'weather_readings' AS sensor_type, sensorid, log_offset, log_partition,
               COLUMNS(* EXCLUDE (log_offset, log_partition, appended_at, sent_at, sensorid)) IS NOT NULL
        FROM weather_readings
    ) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (sensor_type, sensorid, log_offset, log_partition))))
    UNION ALL
    FROM (
        SELECT 'cargo_telemetry' AS sensor_type, sensorid, log_offset, log_partition,
               COLUMNS(* EXCLUDE (log_offset, log_partition, appended_at, sent_at, sensorid)) IS NOT NULL
        FROM cargo_telemetry
    ) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (sensor_type, sensorid, log_offset, log_partition))))
), sensors AS (
    SELECT sensor_type, column_name, sensorid, count(*) AS n, count(*) FILTER (filled) AS n_filled,
           arg_max(filled, (log_offset, log_partition)) AS last_is_filled
    FROM (SELECT DISTINCT * FROM cells WHERE sensorid IS NOT NULL)
    GROUP BY ALL
)
SELECT sensor_type, column_name, sum(n)::BIGINT AS records, sum(n_filled)::BIGINT AS filled_records,
       count(*) AS sensors, count(*) FILTER (n_filled > 0) AS filled_sensors,
       count(*) FILTER (n_filled > 0 AND NOT last_is_filled) AS carried_sensors
FROM sensors
GROUP BY ALL
