-- Count and share of current stations with coordinates and a status.
WITH cur AS (
  SELECT r.*
  FROM station_readings r
  JOIN (SELECT number, max(last_update) AS m
        FROM station_readings
        WHERE number IS NOT NULL AND last_update IS NOT NULL
        GROUP BY number) c
    ON r.number = c.number AND r.last_update = c.m
),
d AS (SELECT DISTINCT number, position.lat AS lat, position.lng AS lng, status FROM cur),
c AS (
  SELECT count(*)::BIGINT AS total_stations,
         count(*) FILTER (WHERE lat IS NOT NULL AND lng IS NOT NULL)::BIGINT AS avec_gps,
         count(status)::BIGINT AS avec_statut
  FROM d
)
SELECT total_stations, avec_gps, avec_statut,
       round((avec_gps * 100.0 / nullif(total_stations, 0))::DECIMAL(38, 12), 1)::DOUBLE AS pct_gps,
       round((avec_statut * 100.0 / nullif(total_stations, 0))::DECIMAL(38, 12), 1)::DOUBLE AS pct_statut
FROM c
