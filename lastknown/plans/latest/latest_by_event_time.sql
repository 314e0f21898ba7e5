-- Each drone's latest values by time of measurement, and whether those by position differ.
WITH timed AS (
    SELECT *, CASE WHEN sent_at <= appended_at THEN sent_at ELSE appended_at END AS event_time FROM drone_locations
), by_time AS (
    SELECT sensorid AS sensorID,
           arg_max(latitude, (event_time, log_offset, log_partition)) AS latitude,
           arg_max(longitude, (event_time, log_offset, log_partition)) AS longitude,
           arg_max(altitude, (event_time, log_offset, log_partition)) AS altitude
    FROM timed
    WHERE sensorid IS NOT NULL
    GROUP BY sensorid
), by_position AS (
    SELECT sensorid AS sensorID,
           arg_max(latitude, (log_offset, log_partition)) AS latitude,
           arg_max(longitude, (log_offset, log_partition)) AS longitude,
           arg_max(altitude, (log_offset, log_partition)) AS altitude
    FROM drone_locations
    WHERE sensorid IS NOT NULL
    GROUP BY sensorid
)
SELECT t.*,
       t.latitude IS DISTINCT FROM p.latitude
       OR t.longitude IS DISTINCT FROM p.longitude
       OR t.altitude IS DISTINCT FROM p.altitude AS differs
FROM by_time t JOIN by_position p USING (sensorID)
