-- A drone's latest values after each batch that holds a record of it.
WITH batches AS (
    SELECT *, (appended_at >= '2025-03-11')::INTEGER + (appended_at >= '2025-03-21')::INTEGER AS batch
    FROM drone_locations
), touched AS (
    SELECT DISTINCT batch AS batch_id, sensorid FROM batches
)
SELECT batch_id, sensorid AS sensorID,
       arg_max(latitude, (log_offset, log_partition)) AS latitude,
       arg_max(longitude, (log_offset, log_partition)) AS longitude,
       arg_max(altitude, (log_offset, log_partition)) AS altitude
FROM touched JOIN batches USING (sensorid)
WHERE batch <= batch_id
GROUP BY batch_id, sensorid
