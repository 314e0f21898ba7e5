-- The drones' latest values, and how they differ from those of the recent records alone.
WITH live AS (
    SELECT sensorid AS sensorID,
           arg_max(latitude, (log_offset, log_partition)) AS latitude,
           arg_max(longitude, (log_offset, log_partition)) AS longitude,
           arg_max(altitude, (log_offset, log_partition)) AS altitude
    FROM drone_locations
    WHERE sensorid IS NOT NULL AND appended_at >= '2025-03-21'
    GROUP BY sensorid
), merged AS (
    SELECT sensorid AS sensorID,
           arg_max(latitude, (log_offset, log_partition)) AS latitude,
           arg_max(longitude, (log_offset, log_partition)) AS longitude,
           arg_max(altitude, (log_offset, log_partition)) AS altitude
    FROM drone_locations
    WHERE sensorid IS NOT NULL
    GROUP BY sensorid
)
SELECT m.*,
       CASE WHEN l.sensorID IS NULL THEN 'inserted'
            WHEN m.latitude IS DISTINCT FROM l.latitude
              OR m.longitude IS DISTINCT FROM l.longitude
              OR m.altitude IS DISTINCT FROM l.altitude THEN 'updated'
            ELSE 'unchanged' END AS effect
FROM merged m LEFT JOIN live l ON l.sensorID = m.sensorID
