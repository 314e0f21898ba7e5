-- The drones whose latest latitude and longitude are not those of their last record with both.
WITH latest AS (
    SELECT sensorid AS sensorID,
           arg_max(latitude, (log_offset, log_partition)) AS latitude,
           arg_max(longitude, (log_offset, log_partition)) AS longitude,
           arg_max(latitude, (log_offset, log_partition)) FILTER (longitude IS NOT NULL) AS fix_latitude,
           arg_max(longitude, (log_offset, log_partition)) FILTER (latitude IS NOT NULL) AS fix_longitude
    FROM drone_locations
    WHERE sensorid IS NOT NULL
    GROUP BY sensorid
)
SELECT *,
       CASE WHEN abs(latitude) <= 90 AND abs(fix_latitude) <= 90 AND abs(longitude) <= 180 AND abs(fix_longitude) <= 180
            THEN 2 * 6371000 * asin(sqrt(least(1,
                pow(sin(radians(fix_latitude - latitude) / 2), 2)
                + cos(radians(latitude)) * cos(radians(fix_latitude))
                * pow(sin(radians(fix_longitude - longitude) / 2), 2))))
       END AS distance_m
FROM latest
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND (latitude IS DISTINCT FROM fix_latitude OR longitude IS DISTINCT FROM fix_longitude)
