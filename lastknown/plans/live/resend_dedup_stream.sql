-- Each identifiable drone reading once.
SELECT DISTINCT sensorid AS sensorID, sent_at, latitude, longitude, altitude
FROM drone_locations
WHERE sensorid IS NOT NULL AND sent_at IS NOT NULL
