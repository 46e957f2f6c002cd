-- Rows older than an update already polled for the same station.
WITH p AS (
  SELECT number, collected_at, last_update,
         max(last_update) OVER (PARTITION BY number ORDER BY collected_at
                                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM station_readings
  WHERE number IS NOT NULL AND last_update IS NOT NULL
)
SELECT number, collected_at, last_update, prev_max, (prev_max - last_update) // 1000 AS behind_s
FROM p WHERE last_update < prev_max
