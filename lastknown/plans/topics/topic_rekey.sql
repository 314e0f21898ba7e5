-- The drone records with their places in a topic of four times the partitions.
WITH width AS (
    SELECT 4 * count(DISTINCT log_partition) AS n FROM drone_locations
), placed AS (
    SELECT DISTINCT *, (('0x' || substr(md5(coalesce(sensorid, '')), 1, 8))::BIGINT % n)::INTEGER AS new_partition
    FROM drone_locations, width
)
SELECT log_partition, log_offset, new_partition,
       row_number() OVER (PARTITION BY new_partition ORDER BY appended_at, log_offset, log_partition) - 1 AS new_offset,
       sensorid AS sensorID, latitude, longitude, altitude
FROM placed
