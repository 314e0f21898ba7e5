-- Each drone's nearest station within five kilometres, found the slow way, by trying every station nearby.
WITH all_drones AS (
    SELECT sensorid AS sensorID,
           arg_max(latitude, (log_offset, log_partition)) AS latitude,
           arg_max(longitude, (log_offset, log_partition)) AS longitude
    FROM drone_locations
    WHERE sensorid IS NOT NULL
    GROUP BY sensorid
), all_stations AS (
    SELECT sensorid AS sensorID,
           arg_max(latitude, (log_offset, log_partition)) AS latitude,
           arg_max(longitude, (log_offset, log_partition)) AS longitude,
           arg_max(temperature, (log_offset, log_partition)) AS temperature,
           arg_max(wind_speed, (log_offset, log_partition)) AS wind_speed,
           arg_max(raining, (log_offset, log_partition)) AS raining
    FROM weather_readings
    WHERE sensorid IS NOT NULL
    GROUP BY sensorid
), drones AS (
    SELECT * FROM all_drones WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), stations AS (
    SELECT * FROM all_stations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), nearest AS (
    SELECT d.sensorID, s.sensorID AS station_id,
           2 * 6371000 * asin(sqrt(least(1,
               pow(sin(radians(s.latitude - d.latitude) / 2), 2)
               + cos(radians(d.latitude)) * cos(radians(s.latitude))
               * pow(sin(radians(s.longitude - d.longitude) / 2), 2)))) AS distance_m,
           temperature, wind_speed, raining
    FROM drones d JOIN stations s ON s.latitude BETWEEN d.latitude - 0.05 AND d.latitude + 0.05
    WHERE distance_m <= 5000
    QUALIFY row_number() OVER (PARTITION BY d.sensorID ORDER BY distance_m, station_id) = 1
)
SELECT sensorID, station_id, distance_m, temperature, wind_speed, raining
FROM drones LEFT JOIN nearest USING (sensorID)
