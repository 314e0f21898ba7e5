-- The drone inserts laid out as a new topic of four partitions.
WITH placed AS (
    SELECT *, (('0x' || substr(md5(coalesce(sensorid, '')), 1, 8))::BIGINT % 4)::INTEGER AS log_partition
    FROM drone_inserts
)
SELECT log_partition, row_number() OVER (PARTITION BY log_partition ORDER BY insert_id) - 1 AS log_offset,
       sensorid AS sensorID, latitude, longitude, altitude
FROM placed
