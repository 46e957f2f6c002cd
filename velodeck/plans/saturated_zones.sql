-- Zones whose current stations are nearly full with few free docks.
WITH cur AS (
  SELECT r.*
  FROM station_readings r
  JOIN (SELECT number, max(last_update) AS m
        FROM station_readings
        WHERE number IS NOT NULL AND last_update IS NOT NULL
        GROUP BY number) c
    ON r.number = c.number AND r.last_update = c.m
),
d AS (
  SELECT DISTINCT number, available_bike_stands, available_bikes::DOUBLE / (available_bikes + available_bike_stands) AS lf,
         coalesce((SELECT arg_min(b.zone, b.zone_rank) FROM zone_boxes b
            WHERE cur.position.lat BETWEEN b.lat_min AND b.lat_max AND cur.position.lng BETWEEN b.lng_min AND b.lng_max), 'Autre') AS quartier
  FROM cur
  WHERE available_bikes IS NOT NULL AND available_bike_stands IS NOT NULL
    AND available_bikes + available_bike_stands > 0
),
m AS (SELECT quartier, avg(lf) AS m_lf, avg(available_bike_stands) AS m_free FROM d GROUP BY quartier)
SELECT quartier,
       round(m_lf::DECIMAL(38, 12), 2)::DOUBLE AS avg_load,
       round(m_free::DECIMAL(38, 12), 1)::DOUBLE AS avg_places_libres
FROM m
WHERE m_lf > 0.85 AND m_free < 15
