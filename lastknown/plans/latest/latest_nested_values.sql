-- Each container's latest values.
SELECT sensorid AS sensorID,
       arg_max(gps, (log_offset, log_partition)) AS gps,
       arg_max(probe_temps, (log_offset, log_partition)) AS probe_temps,
       arg_max(list_sort(map_entries(settings)), (log_offset, log_partition)) AS settings,
       arg_max(load_kg, (log_offset, log_partition)) AS load_kg,
       arg_max(serviced_on, (log_offset, log_partition)) AS serviced_on,
       arg_max(battery_pct, (log_offset, log_partition)) AS battery_pct,
       arg_max(alarm, (log_offset, log_partition)) AS alarm,
       arg_max(diagnostic, (log_offset, log_partition)) AS diagnostic,
       arg_max(remark, (log_offset, log_partition)) AS remark
FROM cargo_telemetry
WHERE sensorid IS NOT NULL
GROUP BY sensorid
