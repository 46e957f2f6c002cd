WITH daily AS (
  SELECT number, DATE '1970-01-01' + CAST(last_update // 86400000 AS INTEGER) AS day, avg(CAST(available_bikes AS DOUBLE) / (available_bikes + available_bike_stands)) AS load
  FROM station_readings
  WHERE number IS NOT NULL AND last_update IS NOT NULL AND bike_stands IS NOT NULL AND position.lat IS NOT NULL AND position.lng IS NOT NULL
    AND available_bikes + available_bike_stands != 0
  GROUP BY ALL
), near AS (
  SELECT number, day, load, lag(load, 1) OVER w AS b1, lag(load, 2) OVER w AS b2, lag(load, 3) OVER w AS b3, lead(load, 1) OVER w AS a1, lead(load, 2) OVER w AS a2
  FROM daily WINDOW w AS (PARTITION BY number ORDER BY day)
)
SELECT number, day, (b1 + b2 + b3) / 3 AS load_before, (load + a1 + a2) / 3 AS load_after
FROM near
WHERE b3 IS NOT NULL AND a2 IS NOT NULL
  AND (least(load, a1, a2) - greatest(b1, b2, b3) >= 0.2 OR least(b1, b2, b3) - greatest(load, a1, a2) >= 0.2)
