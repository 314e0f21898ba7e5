-- Each station's silences of over 48 hours.
SELECT sensorid AS sensorID, appended_at AS silent_since,
       lead(appended_at) OVER (PARTITION BY sensorid ORDER BY appended_at) AS resumed_at
FROM (SELECT DISTINCT sensorid, appended_at FROM weather_readings WHERE sensorid IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(appended_at) FROM weather_readings)) > silent_since + INTERVAL 48 HOUR
