-- Each drone value that differs from the one before it in its column.
WITH cells AS (
    SELECT log_partition, log_offset, sensorid,
           unnest(['latitude', 'longitude', 'altitude']) AS column_name,
           unnest([latitude, longitude, altitude]) AS new_value
    FROM (SELECT DISTINCT * FROM drone_locations WHERE sensorid IS NOT NULL)
)
SELECT log_partition, log_offset, column_name, sensorid AS sensorID,
       lag(new_value) OVER (PARTITION BY sensorid, column_name ORDER BY log_offset, log_partition) AS old_value,
       new_value
FROM cells
WHERE new_value IS NOT NULL
QUALIFY old_value IS DISTINCT FROM new_value
