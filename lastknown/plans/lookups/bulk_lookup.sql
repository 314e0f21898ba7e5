-- Each request for a drone with that drone's latest values.
WITH latest AS (
    SELECT sensorid AS sensorID,
           arg_max(latitude, (log_offset, log_partition)) AS latitude,
           arg_max(longitude, (log_offset, log_partition)) AS longitude,
           arg_max(altitude, (log_offset, log_partition)) AS altitude
    FROM drone_locations
    WHERE sensorid IS NOT NULL
    GROUP BY sensorid
), requests AS (
    SELECT DISTINCT * FROM lookup_requests WHERE sensor_type = 'drone_locations'
)
SELECT request_id, r.sensorid AS sensorID, l.sensorID IS NOT NULL AS found, latitude, longitude, altitude
FROM requests r LEFT JOIN latest l ON l.sensorID = r.sensorid
