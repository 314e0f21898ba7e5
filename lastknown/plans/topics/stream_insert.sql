-- The drone inserts as the next records of the drone log.
WITH ends AS (
    SELECT log_partition, max(log_offset) AS last_offset FROM drone_locations GROUP BY log_partition
), width AS (
    SELECT greatest(max(log_partition) + 1, 4) AS n FROM ends
), placed AS (
    SELECT *, (('0x' || substr(md5(coalesce(sensorid, '')), 1, 8))::BIGINT % n)::INTEGER AS log_partition
    FROM drone_inserts, width
)
SELECT log_partition,
       coalesce(last_offset, -1) + row_number() OVER (PARTITION BY log_partition ORDER BY insert_id) AS log_offset,
       sensorid AS sensorID, latitude, longitude, altitude
FROM placed LEFT JOIN ends USING (log_partition)
