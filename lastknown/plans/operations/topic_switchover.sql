-- The latest values when every insert counts as newer than the whole old topic.
WITH records AS (
    SELECT false AS is_new, * FROM drone_locations
    UNION ALL BY NAME
    SELECT true AS is_new, insert_id AS log_offset, 0 AS log_partition, * FROM drone_inserts
)
SELECT sensorid AS sensorID,
       arg_max(latitude, (is_new, log_offset, log_partition)) AS latitude,
       arg_max(longitude, (is_new, log_offset, log_partition)) AS longitude,
       arg_max(altitude, (is_new, log_offset, log_partition)) AS altitude,
       bool_or(is_new) AS moved
FROM records
WHERE sensorid IS NOT NULL
GROUP BY sensorid
