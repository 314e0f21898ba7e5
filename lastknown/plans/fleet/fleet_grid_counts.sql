-- The drones per one-degree cell of their latest position.
WITH latest AS (
    SELECT sensorid AS sensorID,
           arg_max(latitude, (log_offset, log_partition)) AS latitude,
           arg_max(longitude, (log_offset, log_partition)) AS longitude,
           arg_max(altitude, (log_offset, log_partition)) AS altitude
    FROM drone_locations
    WHERE sensorid IS NOT NULL
    GROUP BY sensorid
)
SELECT floor(latitude)::INTEGER AS cell_latitude, floor(longitude)::INTEGER AS cell_longitude, count(*) AS drones,
       count(*) FILTER (isfinite(altitude) AND altitude > 0) AS airborne,
       avg(altitude) FILTER (isfinite(altitude) AND altitude > 0) AS mean_altitude
FROM latest
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY ALL
