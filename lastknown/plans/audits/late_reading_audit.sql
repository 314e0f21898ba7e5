-- The drones with records that were sent before an earlier record of theirs.
WITH judged AS (
    SELECT *, epoch_us(max(sent_at) OVER earlier) - epoch_us(sent_at) AS lag_us
    FROM (SELECT DISTINCT * FROM drone_locations WHERE sensorid IS NOT NULL AND sent_at <= appended_at)
    WINDOW earlier AS (
        PARTITION BY sensorid ORDER BY log_offset, log_partition ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT sensorid AS sensorID, count(*) AS records, count(*) FILTER (lag_us > 0) AS late_records,
       max(lag_us) // 1000000 AS worst_lag_seconds,
       arg_max(coalesce(lag_us > 0, false), (log_offset, log_partition)) AS ends_late
FROM judged
GROUP BY sensorid
HAVING late_records > 0
