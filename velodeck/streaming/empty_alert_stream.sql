-- Readings with no bike whose previous kept reading had some.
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
l AS (
  SELECT number, last_update, available_bikes,
         lag(last_update) OVER (PARTITION BY number ORDER BY last_update) AS previous_update,
         lag(available_bikes) OVER (PARTITION BY number ORDER BY last_update) AS previous_bikes
  FROM kept
)
SELECT number, last_update, previous_update, previous_bikes
FROM l WHERE available_bikes = 0 AND previous_bikes > 0
