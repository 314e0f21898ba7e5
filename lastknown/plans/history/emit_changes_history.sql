-- Each drone's row after every one of its records.
SELECT log_partition, log_offset, sensorid AS sensorID,
       last_value(latitude IGNORE NULLS) OVER so_far AS latitude,
       last_value(longitude IGNORE NULLS) OVER so_far AS longitude,
       last_value(altitude IGNORE NULLS) OVER so_far AS altitude
FROM (SELECT DISTINCT * FROM drone_locations WHERE sensorid IS NOT NULL)
WINDOW so_far AS (PARTITION BY sensorid ORDER BY log_offset, log_partition ROWS UNBOUNDED PRECEDING)
