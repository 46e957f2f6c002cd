-- The fifteen largest currently empty stations.
WITH cur AS (
  SELECT r.*
  FROM station_readings r
  JOIN (SELECT number, max(last_update) AS m
        FROM station_readings
        WHERE number IS NOT NULL AND last_update IS NOT NULL
        GROUP BY number) c
    ON r.number = c.number AND r.last_update = c.m
)
SELECT DISTINCT number, name, bike_stands, available_bikes, available_bike_stands
FROM cur
WHERE available_bikes = 0
ORDER BY bike_stands DESC NULLS LAST, number ASC NULLS LAST, name ASC NULLS LAST,
         available_bike_stands ASC NULLS LAST
LIMIT 15
