-- Each partition's backlog while the jobs are stopped, and after they have caught up.
WITH logs AS (
    SELECT 'drone_locations' AS sensor_type, log_partition, log_offset, appended_at FROM drone_locations
    UNION ALL BY NAME
    SELECT 'weather_readings' AS sensor_type, log_partition, log_offset, appended_at FROM weather_readings
    UNION ALL BY NAME
    SELECT 'cargo_telemetry' AS sensor_type, log_partition, log_offset, appended_at FROM cargo_telemetry
), staged AS (
    SELECT *,
           max(appended_at) OVER (PARTITION BY sensor_type) AS newest,
           max(log_offset) FILTER (stage = 'resumed' OR appended_at < '2025-03-21')
               OVER (PARTITION BY stage, sensor_type, log_partition) AS applied
    FROM (SELECT DISTINCT * FROM logs), (VALUES ('stopped'), ('resumed')) stages (stage)
)
SELECT stage, sensor_type, log_partition, max(applied) AS applied_offset, max(log_offset) AS end_offset,
       count(*) FILTER (coalesce(log_offset > applied, true)) AS records_behind,
       min(appended_at) FILTER (coalesce(log_offset > applied, true)) AS waiting_since,
       coalesce((epoch_us(max(newest)) - epoch_us(waiting_since)) // 1000000, 0) AS seconds_behind
FROM staged
GROUP BY stage, sensor_type, log_partition
