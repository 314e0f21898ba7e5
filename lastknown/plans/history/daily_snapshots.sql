-- The drones' latest values at the end of each day of a month.
WITH days AS (
    SELECT DATE '2025-03-01' + n::INTEGER AS snapshot_date FROM range(31) numbers(n)
)
SELECT snapshot_date, sensorid AS sensorID,
       arg_max(latitude, (log_offset, log_partition)) AS latitude,
       arg_max(longitude, (log_offset, log_partition)) AS longitude,
       arg_max(altitude, (log_offset, log_partition)) AS altitude,
       bool_or(appended_at::DATE = snapshot_date) AS reported
FROM drone_locations JOIN days ON appended_at::DATE <= snapshot_date
WHERE sensorid IS NOT NULL
GROUP BY snapshot_date, sensorid
