-- Each station's latest reading polled by 1710000000.
WITH latest AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (
          PARTITION BY number
          ORDER BY last_update DESC NULLS LAST, collected_at DESC NULLS LAST,
                   available_bikes DESC NULLS LAST, available_bike_stands DESC NULLS LAST,
                   bike_stands DESC NULLS LAST, status DESC NULLS LAST) AS rn
        FROM station_readings
        WHERE number IS NOT NULL AND last_update IS NOT NULL AND collected_at <= 1710000000)
  WHERE rn = 1
)
SELECT number, last_update, collected_at, available_bikes, available_bike_stands, bike_stands, status
FROM latest
