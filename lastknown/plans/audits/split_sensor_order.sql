-- The drones in several partitions, with their highest and their newest record.
SELECT sensorid AS sensorID, list_sort(list(DISTINCT log_partition)) AS log_partitions,
       arg_max(log_partition, (log_offset, log_partition)) AS top_partition, max(log_offset) AS top_offset,
       arg_max(log_partition, (appended_at, log_offset, log_partition)) AS newest_partition,
       arg_max(log_offset, (appended_at, log_offset, log_partition)) AS newest_offset,
       top_partition = newest_partition AND top_offset = newest_offset AS agrees
FROM drone_locations
WHERE sensorid IS NOT NULL
GROUP BY sensorid
HAVING count(DISTINCT log_partition) > 1
