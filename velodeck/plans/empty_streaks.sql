-- Runs of consecutive empty readings spanning at least four hours.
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
r AS (
  SELECT number, t, available_bikes = 0 AS empty,
         sum(CASE WHEN available_bikes = 0 THEN 0 ELSE 1 END)
           OVER (PARTITION BY number ORDER BY last_update ROWS UNBOUNDED PRECEDING) AS run
  FROM kept
)
SELECT number, make_timestamp((min(t)) * 1000000) AS streak_start, make_timestamp((max(t)) * 1000000) AS streak_end,
       (max(t) - min(t))::BIGINT AS duration_s, count(*)::BIGINT AS readings
FROM r
WHERE empty
GROUP BY number, run
HAVING max(t) - min(t) >= 14400
