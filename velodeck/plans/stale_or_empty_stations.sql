-- Every current station that is stale or open and empty.
WITH cur AS (
  SELECT r.*
  FROM station_readings r
  JOIN (SELECT number, max(last_update) AS m
        FROM station_readings
        WHERE number IS NOT NULL AND last_update IS NOT NULL
        GROUP BY number) c
    ON r.number = c.number AND r.last_update = c.m
),
s AS (
  SELECT DISTINCT number, name, status, available_bikes,
         strftime(make_timestamp((last_update // 1000) * 1000000), '%Y-%m-%d %H:%M:%S') AS derniere_maj,
         (1710738000 - last_update // 1000)::DOUBLE / 3600 AS heures_sans_maj
  FROM cur
  WHERE 1710738000 - last_update // 1000 > 7200 OR (status = 'OPEN' AND available_bikes = 0)
)
SELECT * FROM s
