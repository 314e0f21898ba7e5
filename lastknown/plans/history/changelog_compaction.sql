-- Each drone's last old change, and all recent changes.
WITH changes AS (
    SELECT log_partition, log_offset, sensorid AS sensorID,
           last_value(latitude IGNORE NULLS) OVER so_far AS latitude,
           last_value(longitude IGNORE NULLS) OVER so_far AS longitude,
           last_value(altitude IGNORE NULLS) OVER so_far AS altitude,
           appended_at < '2025-03-21' AS in_snapshot
    FROM (SELECT DISTINCT * FROM drone_locations WHERE sensorid IS NOT NULL)
    WINDOW so_far AS (PARTITION BY sensorid ORDER BY log_offset, log_partition ROWS UNBOUNDED PRECEDING)
)
SELECT *
FROM changes
QUALIFY NOT in_snapshot
     OR row_number() OVER (PARTITION BY sensorID, in_snapshot ORDER BY log_offset DESC, log_partition DESC) = 1
