-- The latest values without the faulty period, compared with those of all records.
WITH compared AS (
    SELECT sensorid, bool_or(is_sound) AS remains,
           arg_max(latitude, (log_offset, log_partition)) FILTER (is_sound) AS latitude,
           arg_max(longitude, (log_offset, log_partition)) FILTER (is_sound) AS longitude,
           arg_max(altitude, (log_offset, log_partition)) FILTER (is_sound) AS altitude,
           arg_max(latitude, (log_offset, log_partition)) AS old_latitude,
           arg_max(longitude, (log_offset, log_partition)) AS old_longitude,
           arg_max(altitude, (log_offset, log_partition)) AS old_altitude
    FROM (SELECT *, appended_at < '2025-03-24' OR appended_at >= '2025-03-27' AS is_sound FROM drone_locations)
    WHERE sensorid IS NOT NULL
    GROUP BY sensorid
)
SELECT sensorid AS sensorID, latitude, longitude, altitude,
       CASE WHEN NOT remains THEN 'deleted'
            WHEN latitude IS DISTINCT FROM old_latitude OR longitude IS DISTINCT FROM old_longitude
                 OR altitude IS DISTINCT FROM old_altitude THEN 'corrected'
            ELSE 'unchanged' END AS effect
FROM compared
