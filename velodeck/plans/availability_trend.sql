-- Bikes now versus the newest reading at least ten minutes older.
WITH kept AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, last_update // 1000 AS t, row_number() OVER (
          PARTITION BY number, last_update
          ORDER BY collected_at DESC NULLS LAST, available_bikes DESC NULLS LAST,
                   available_bike_stands DESC NULLS LAST, number) AS rn
        FROM station_readings
        WHERE number IS NOT NULL AND last_update IS NOT NULL)
  WHERE rn = 1
),
now AS (
  SELECT number, available_bikes AS bikes, t
  FROM (SELECT *, row_number() OVER (PARTITION BY number ORDER BY last_update DESC) AS rn FROM kept)
  WHERE rn = 1
),
earlier AS (
  SELECT number, eb
  FROM (SELECT kept.number, kept.available_bikes AS eb,
               row_number() OVER (PARTITION BY kept.number ORDER BY kept.last_update DESC) AS rn
        FROM kept JOIN now ON kept.number = now.number AND kept.t <= now.t - 600)
  WHERE rn = 1
)
SELECT now.number, now.bikes, earlier.eb AS earlier_bikes, now.bikes - earlier.eb AS delta,
       CASE WHEN now.bikes - earlier.eb > 0 THEN 'up'
            WHEN now.bikes - earlier.eb < 0 THEN 'down'
            WHEN now.bikes - earlier.eb = 0 THEN 'flat' END AS direction
FROM now LEFT JOIN earlier ON now.number = earlier.number
