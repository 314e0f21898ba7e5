-- Each drone's activity.
SELECT sensorid AS sensorID, count(DISTINCT (log_partition, log_offset)) AS records,
       count(DISTINCT log_partition) AS partitions_used,
       min(appended_at) AS first_appended_at, max(appended_at) AS last_appended_at
FROM drone_locations
WHERE sensorid IS NOT NULL
GROUP BY sensorid
