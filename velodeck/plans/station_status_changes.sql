-- Every change of status between consecutive kept readings.
WITH kept AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, last_update // 1000 AS t, row_number() OVER (
          PARTITION BY number, last_update
          ORDER BY collected_at DESC NULLS LAST, available_bikes DESC NULLS LAST,
                   available_bike_stands DESC NULLS LAST, status DESC NULLS LAST) AS rn
        FROM station_readings
        WHERE number IS NOT NULL AND last_update IS NOT NULL)
  WHERE rn = 1
),
l AS (
  SELECT number, last_update, status,
         lag(status) OVER (PARTITION BY number ORDER BY last_update) AS from_status,
         row_number() OVER (PARTITION BY number ORDER BY last_update) AS rn
  FROM kept
)
SELECT number, last_update, from_status, status AS to_status
FROM l WHERE rn > 1 AND status IS DISTINCT FROM from_status
