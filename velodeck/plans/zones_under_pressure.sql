-- Five zones with most currently empty stations, then most capacity.
WITH cur AS (
  SELECT r.*
  FROM station_readings r
  JOIN (SELECT number, max(last_update) AS m
        FROM station_readings
        WHERE number IS NOT NULL AND last_update IS NOT NULL
        GROUP BY number) c
    ON r.number = c.number AND r.last_update = c.m
),
z AS (
  SELECT DISTINCT number, bike_stands, available_bikes,
         coalesce((SELECT arg_min(b.zone, b.zone_rank) FROM zone_boxes b
            WHERE cur.position.lat BETWEEN b.lat_min AND b.lat_max AND cur.position.lng BETWEEN b.lng_min AND b.lng_max), 'Autre') AS quartier
  FROM cur
)
SELECT quartier,
       count(*) FILTER (WHERE available_bikes = 0)::BIGINT AS stations_vides,
       sum(bike_stands)::BIGINT AS capacite_totale
FROM z
GROUP BY quartier
ORDER BY stations_vides DESC NULLS LAST, capacite_totale DESC NULLS LAST, quartier
LIMIT 5
