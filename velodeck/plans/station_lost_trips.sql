WITH kept AS (
  SELECT *, last_update // 1000 AS t
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY number, last_update
      ORDER BY collected_at DESC NULLS LAST, available_bikes DESC NULLS LAST, available_bike_stands DESC NULLS LAST
    ) AS place
    FROM station_readings WHERE number IS NOT NULL AND last_update IS NOT NULL
  ) WHERE place = 1 AND available_bikes IS NOT NULL
), pairs AS (
  SELECT number, t // 3600 % 24 AS hour, t - lag(t) OVER w AS gap, available_bikes - lag(available_bikes) OVER w AS change,
    lag(available_bikes) OVER w = 0 AS was_empty, coalesce(lag(available_bike_stands) OVER w = 0, false) AS was_full
  FROM kept WINDOW w AS (PARTITION BY number ORDER BY last_update)
), hours AS (
  SELECT number, hour, sum(greatest(-change, 0)) AS taken, sum(greatest(change, 0)) AS returned,
    coalesce(sum(gap) FILTER (was_empty), 0) AS empty_s, coalesce(sum(gap) FILTER (was_full), 0) AS full_s,
    coalesce(sum(greatest(-change, 0)) FILTER (NOT was_empty) / nullif(sum(gap) FILTER (NOT was_empty), 0), 0) AS taken_rate,
    coalesce(sum(greatest(change, 0)) FILTER (NOT was_full) / nullif(sum(gap) FILTER (NOT was_full), 0), 0) AS returned_rate
  FROM pairs WHERE gap <= 1800 GROUP BY number, hour
)
SELECT number, CAST(sum(taken) AS BIGINT) AS taken, CAST(sum(returned) AS BIGINT) AS returned, CAST(sum(empty_s) AS BIGINT) AS empty_s,
  CAST(sum(full_s) AS BIGINT) AS full_s, sum(taken_rate * empty_s) AS lost_taken, sum(returned_rate * full_s) AS lost_returned
FROM hours GROUP BY number
