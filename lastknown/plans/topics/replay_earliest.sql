-- The drone rows per partition that were there before a reader started, and those that came after.
SELECT log_partition, CASE WHEN appended_at < '2025-03-21' THEN 'backlog' ELSE 'live' END AS era,
       count(*) AS received, min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM drone_locations
GROUP BY ALL
