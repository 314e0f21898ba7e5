-- Every cargo record once, unchanged.
SELECT DISTINCT ON (log_partition, log_offset)
       log_partition, log_offset, sensorid AS sensorID, gps, probe_temps, list_sort(map_entries(settings)) AS settings,
       load_kg, serviced_on, battery_pct, alarm, diagnostic, remark
FROM cargo_telemetry
