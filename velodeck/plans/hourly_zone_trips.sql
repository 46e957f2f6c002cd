WITH kept AS (
  SELECT *, last_update // 1000 AS t, position.lat AS lat, position.lng AS lng
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY number, last_update
      ORDER BY collected_at DESC NULLS LAST, available_bikes DESC NULLS LAST, available_bike_stands DESC NULLS LAST,
        bike_stands DESC NULLS LAST, status DESC NULLS LAST, position.lat DESC NULLS LAST, position.lng DESC NULLS LAST
    ) AS place
    FROM station_readings WHERE number IS NOT NULL AND last_update IS NOT NULL
  ) WHERE place = 1 AND available_bikes IS NOT NULL
), pairs AS (
  SELECT t, lat, lng, t - lag(t) OVER w AS gap, available_bikes - lag(available_bikes) OVER w AS change
  FROM kept WINDOW w AS (PARTITION BY number ORDER BY last_update)
), placed AS (
  SELECT lpad(CAST(t // 3600 % 24 AS VARCHAR), 2, '0') AS heure, gap, change,
    coalesce((SELECT arg_min(zone, zone_rank) FROM zone_boxes z WHERE lat BETWEEN lat_min AND lat_max AND lng BETWEEN lng_min AND lng_max), 'Autre') AS quartier
  FROM pairs WHERE gap <= 1800
)
SELECT heure, quartier, CAST(sum(greatest(-change, 0)) AS BIGINT) AS taken, CAST(sum(greatest(change, 0)) AS BIGINT) AS returned,
  CAST(sum(gap) AS BIGINT) AS observed_s
FROM placed GROUP BY heure, quartier
