-- How old readings are when polled, per station.
WITH l AS (
  SELECT number, collected_at - last_update // 1000 AS lag FROM station_readings WHERE number IS NOT NULL AND last_update IS NOT NULL
)
SELECT number, count(*)::BIGINT AS readings, min(lag) AS min_lag, max(lag) AS max_lag, avg(lag) AS avg_lag,
       count(*) FILTER (WHERE lag < 0)::BIGINT AS future_rows,
       count(*) FILTER (WHERE lag > 1800)::BIGINT AS stale_rows
FROM l GROUP BY number
