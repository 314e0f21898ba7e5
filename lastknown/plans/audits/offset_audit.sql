-- The offsets, repeats and gaps of every topic partition.
WITH positions AS (
    SELECT 'drone_locations' AS source_table, source_table AS topic, log_partition, log_offset FROM drone_locations
    UNION ALL
    SELECT 'weather_readings' AS source_table, source_table AS topic, log_partition, log_offset FROM weather_readings
    UNION ALL
    SELECT 'cargo_telemetry' AS source_table, source_table AS topic, log_partition, log_offset FROM cargo_telemetry
    UNION ALL
    SELECT 'topic_messages' AS source_table, topic, log_partition, log_offset FROM topic_messages
), offsets AS (
    SELECT *, count(*) AS copies FROM positions GROUP BY ALL
), steps AS (
    SELECT *, coalesce(log_offset - lag(log_offset) OVER in_partition - 1, 0) AS gap
    FROM offsets
    WINDOW in_partition AS (PARTITION BY source_table, topic, log_partition ORDER BY log_offset)
)
SELECT source_table, topic, log_partition, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(*) AS records, sum(copies - 1)::BIGINT AS repeats,
       count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing, max(gap) AS longest_gap
FROM steps
GROUP BY ALL
