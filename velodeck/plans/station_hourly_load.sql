-- Samples, mean load and empty share per station and hour of day.
SELECT number, strftime(make_timestamp((last_update // 1000) * 1000000), '%H') AS heure, count(*)::BIGINT AS samples,
       avg(available_bikes::DOUBLE / (available_bikes + available_bike_stands)) AS avg_load,
       (count(*) FILTER (WHERE available_bikes = 0))::DOUBLE / count(*) AS empty_share
FROM station_readings
WHERE last_update IS NOT NULL AND available_bikes IS NOT NULL AND available_bike_stands IS NOT NULL AND bike_stands IS NOT NULL AND position.lat IS NOT NULL AND position.lng IS NOT NULL AND available_bikes + available_bike_stands <> 0 AND number IS NOT NULL
GROUP BY ALL
