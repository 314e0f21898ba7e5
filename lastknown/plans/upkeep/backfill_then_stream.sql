-- Each container's latest values, and which of two overlapping inputs hold a record of it.
SELECT sensorid AS sensorID,
       arg_max(load_kg, (log_offset, log_partition)) AS load_kg,
       arg_max(serviced_on, (log_offset, log_partition)) AS serviced_on,
       arg_max(battery_pct, (log_offset, log_partition)) AS battery_pct,
       arg_max(alarm, (log_offset, log_partition)) AS alarm,
       CASE WHEN max(appended_at) < '2025-03-18' THEN 'backfill'
            WHEN min(appended_at) >= '2025-03-21' THEN 'stream'
            ELSE 'both' END AS seen_by
FROM cargo_telemetry
WHERE sensorid IS NOT NULL
GROUP BY sensorid
