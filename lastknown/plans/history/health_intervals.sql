-- The runs of equal health values of each station.
WITH marked AS (
    SELECT *, health IS DISTINCT FROM lag(health) OVER in_log_order AS starts
    FROM (SELECT DISTINCT * FROM weather_readings WHERE sensorid IS NOT NULL AND health IS NOT NULL)
    WINDOW in_log_order AS (PARTITION BY sensorid ORDER BY log_offset, log_partition)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY sensorid ORDER BY log_offset, log_partition) AS interval_no
    FROM marked
), runs AS (
    SELECT sensorid, interval_no, health, min(appended_at) FILTER (starts) AS valid_from, count(*) AS records
    FROM numbered
    GROUP BY ALL
)
SELECT sensorid AS sensorID, interval_no, health, valid_from,
       lead(valid_from) OVER (PARTITION BY sensorid ORDER BY interval_no) AS valid_to, records
FROM runs
