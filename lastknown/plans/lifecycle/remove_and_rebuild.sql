-- The latest values of the requested drones, once for each life of the type.
WITH latest AS (
    SELECT sensorid AS sensorID,
           arg_max(latitude, (log_offset, log_partition)) AS latitude,
           arg_max(longitude, (log_offset, log_partition)) AS longitude,
           arg_max(altitude, (log_offset, log_partition)) AS altitude
    FROM drone_locations
    WHERE sensorid IS NOT NULL
    GROUP BY sensorid
)
SELECT unnest([1, 2]) AS round_no, *
FROM latest
WHERE sensorID IN (SELECT sensorid FROM lookup_requests WHERE sensor_type = 'drone_locations')
