WITH kept AS (
  SELECT *, last_update // 1000 AS t, lead(last_update // 1000) OVER (PARTITION BY number ORDER BY last_update) AS next_t
  FROM (
    SELECT *, position.lat AS lat, position.lng AS lng, row_number() OVER (
      PARTITION BY number, last_update
      ORDER BY collected_at DESC NULLS LAST, available_bikes DESC NULLS LAST, available_bike_stands DESC NULLS LAST,
        bike_stands DESC NULLS LAST, status DESC NULLS LAST, position.lat DESC NULLS LAST, position.lng DESC NULLS LAST
    ) AS place
    FROM station_readings WHERE number IS NOT NULL AND last_update IS NOT NULL
  ) WHERE place = 1
), held AS (
  SELECT CAST(make_timestamp(t * 1000000) AS DATE) AS day, least(next_t - t, 1800) AS s, available_bikes AS b, available_bike_stands AS f,
    coalesce((SELECT arg_min(zone, zone_rank) FROM zone_boxes z WHERE lat BETWEEN lat_min AND lat_max AND lng BETWEEN lng_min AND lng_max), 'Autre') AS quartier
  FROM kept WHERE next_t IS NOT NULL AND status = 'OPEN' AND available_bikes IS NOT NULL AND available_bike_stands IS NOT NULL
)
SELECT day, quartier, CAST(sum(s) AS BIGINT) AS open_s, CAST(sum(CASE WHEN b = 0 THEN s ELSE 0 END) AS BIGINT) AS empty_s,
  CAST(sum(CASE WHEN f = 0 THEN s ELSE 0 END) AS BIGINT) AS full_s,
  sum(CASE WHEN b <> 0 AND f <> 0 THEN s ELSE 0 END) * 100.0 / sum(s) AS service_pct
FROM held GROUP BY day, quartier HAVING sum(s) > 0
