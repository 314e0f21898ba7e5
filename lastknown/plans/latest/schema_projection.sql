-- The weather rows with the ID first and without the log's columns.
SELECT sensorid AS sensorID, temperature, humidity, wind_speed, raining, health, latitude, longitude
FROM weather_readings
