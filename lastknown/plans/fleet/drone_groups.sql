-- The drones that each drone reaches in steps of at most 100 metres, found the slow way, by following every link.
WITH RECURSIVE latest AS (
    SELECT sensorid AS sensorID,
           arg_max(latitude, (log_offset, log_partition)) AS latitude,
           arg_max(longitude, (log_offset, log_partition)) AS longitude
    FROM drone_locations
    WHERE sensorid IS NOT NULL
    GROUP BY sensorid
), drones AS (
    SELECT * FROM latest WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), links AS (
    SELECT a.sensorID AS one, b.sensorID AS other
    FROM drones a JOIN drones b ON b.latitude BETWEEN a.latitude - 0.001 AND a.latitude + 0.001
    WHERE 2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 100
), reached AS (
    SELECT sensorID, sensorID AS member FROM drones
    UNION
    SELECT sensorID, other FROM reached JOIN links ON one = member
)
SELECT sensorID, min(member) AS group_id, count(*) AS group_size
FROM reached
GROUP BY sensorID
