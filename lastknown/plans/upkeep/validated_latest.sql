-- Each drone's latest values among its plausible records, and the number of the others.
WITH judged AS (
    SELECT DISTINCT *,
           coalesce(isfinite(latitude) AND latitude BETWEEN -90 AND 90, true)
           AND coalesce(isfinite(longitude) AND longitude BETWEEN -180 AND 180, true)
           AND coalesce(isfinite(altitude), true) AS accepted
    FROM drone_locations
)
SELECT sensorid AS sensorID,
       arg_max(latitude, (log_offset, log_partition)) FILTER (accepted) AS latitude,
       arg_max(longitude, (log_offset, log_partition)) FILTER (accepted) AS longitude,
       arg_max(altitude, (log_offset, log_partition)) FILTER (accepted) AS altitude,
       count(*) FILTER (NOT accepted) AS rejected
FROM judged
WHERE sensorid IS NOT NULL
GROUP BY sensorid
