-- One call per type and week, with the rows and the values that it gets back.
WITH sensors AS (
    SELECT 'drone_locations' AS sensor_type, sensorid,
           list_sum([sign(n) FOR n IN [count(latitude), count(longitude), count(altitude)]]) AS known
    FROM drone_locations GROUP BY sensorid
    UNION ALL
    SELECT 'weather_readings' AS sensor_type, sensorid,
           list_sum([sign(n) FOR n IN [count(temperature), count(humidity), count(wind_speed), count(raining),
               count(health), count(latitude), count(longitude)]]) AS known
    FROM weather_readings GROUP BY sensorid
    UNION ALL
    SELECT 'cargo_telemetry' AS sensor_type, sensorid,
           list_sum([sign(n) FOR n IN [count(gps), count(probe_temps), count(settings), count(load_kg),
               count(serviced_on), count(battery_pct), count(alarm), count(diagnostic), count(remark)]]) AS known
    FROM cargo_telemetry GROUP BY sensorid
), asked AS (
    SELECT DISTINCT sensor_type, date_trunc('week', requested_at)::DATE AS week_start, sensorid,
           coalesce(sensor_type IN ('drone_locations', 'weather_readings', 'cargo_telemetry'), false) AS is_served
    FROM lookup_requests
)
SELECT sensor_type, week_start, count(sensorid) AS ids_asked, if(is_served, 'answered', 'failed') AS outcome,
       CASE WHEN is_served THEN count(known) END AS rows_returned,
       CASE WHEN is_served THEN coalesce(sum(known), 0)::BIGINT END AS values_returned
FROM asked LEFT JOIN sensors USING (sensor_type, sensorid)
GROUP BY sensor_type, week_start, is_served
