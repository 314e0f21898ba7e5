-- Each drone's runs of records without a pause of over ten minutes.
WITH marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY sensorid ORDER BY sent_at) + INTERVAL 10 MINUTE AS takes_off
    FROM (SELECT DISTINCT * FROM drone_locations WHERE sensorid IS NOT NULL AND sent_at IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (takes_off) OVER (PARTITION BY sensorid ORDER BY sent_at) AS flight FROM marked
)
SELECT sensorid AS sensorID, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS records,
       max(altitude) FILTER (isfinite(altitude)) AS peak_altitude,
       arg_max(latitude, (log_offset, log_partition)) AS latitude,
       arg_max(longitude, (log_offset, log_partition)) AS longitude
FROM numbered
GROUP BY sensorid, flight
