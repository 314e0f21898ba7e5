-- The drones whose latest values are new or different since a day.
WITH earlier AS (
    SELECT sensorid AS sensorID,
           arg_max(latitude, (log_offset, log_partition)) AS latitude,
           arg_max(longitude, (log_offset, log_partition)) AS longitude,
           arg_max(altitude, (log_offset, log_partition)) AS altitude
    FROM drone_locations
    WHERE sensorid IS NOT NULL AND appended_at < '2025-03-15'
    GROUP BY sensorid
), later AS (
    SELECT sensorid AS sensorID,
           arg_max(latitude, (log_offset, log_partition)) AS latitude,
           arg_max(longitude, (log_offset, log_partition)) AS longitude,
           arg_max(altitude, (log_offset, log_partition)) AS altitude
    FROM drone_locations
    WHERE sensorid IS NOT NULL
    GROUP BY sensorid
)
SELECT l.sensorID, CASE WHEN e.sensorID IS NULL THEN 'added' ELSE 'changed' END AS change_kind,
       e.latitude AS old_latitude, e.longitude AS old_longitude, e.altitude AS old_altitude,
       l.latitude AS new_latitude, l.longitude AS new_longitude, l.altitude AS new_altitude
FROM later l LEFT JOIN earlier e ON e.sensorID = l.sensorID
WHERE e.sensorID IS NULL
   OR e.latitude IS DISTINCT FROM l.latitude
   OR e.longitude IS DISTINCT FROM l.longitude
   OR e.altitude IS DISTINCT FROM l.altitude
