-- The drones' latest values laid out as a topic of four partitions.
WITH latest AS (
    SELECT (('0x' || substr(md5(sensorid), 1, 8))::BIGINT % 4)::INTEGER AS home,
           sensorid AS sensorID,
           arg_max(latitude, (log_offset, log_partition)) AS latitude,
           arg_max(longitude, (log_offset, log_partition)) AS longitude,
           arg_max(altitude, (log_offset, log_partition)) AS altitude
    FROM drone_locations
    WHERE sensorid IS NOT NULL
    GROUP BY sensorid
)
SELECT home AS log_partition, row_number() OVER (PARTITION BY home ORDER BY sensorID) - 1 AS log_offset,
       sensorID, latitude, longitude, altitude
FROM latest
