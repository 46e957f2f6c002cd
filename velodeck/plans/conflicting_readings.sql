-- Station update times carrying more than one distinct reading.
SELECT number, last_update,
       count(DISTINCT {'b': available_bikes, 'f': available_bike_stands, 'c': bike_stands, 's': status})::BIGINT AS variants,
       count(*)::BIGINT AS rows, min(available_bikes) AS min_bikes, max(available_bikes) AS max_bikes
FROM station_readings
WHERE number IS NOT NULL AND last_update IS NOT NULL
GROUP BY number, last_update
HAVING variants > 1
