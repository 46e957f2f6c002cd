-- Per zone over one current reading per station: stations, capacity, revenue.
WITH latest AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (
          PARTITION BY number
          ORDER BY last_update DESC NULLS LAST, collected_at DESC NULLS LAST,
                   available_bikes DESC NULLS LAST, available_bike_stands DESC NULLS LAST,
                   bike_stands DESC NULLS LAST, position.lat DESC NULLS LAST, position.lng DESC NULLS LAST) AS rn
        FROM station_readings
        WHERE number IS NOT NULL AND last_update IS NOT NULL)
  WHERE rn = 1
),
r AS (
  SELECT coalesce((SELECT arg_min(b.zone, b.zone_rank) FROM zone_boxes b
            WHERE latest.position.lat BETWEEN b.lat_min AND b.lat_max AND latest.position.lng BETWEEN b.lng_min AND b.lng_max), 'Autre') AS zone, bike_stands,
         trunc((((available_bikes::DOUBLE / (available_bikes + available_bike_stands)) * bike_stands) * 2) * 365)::BIGINT AS revenue
  FROM latest
  WHERE available_bikes IS NOT NULL AND available_bike_stands IS NOT NULL AND bike_stands IS NOT NULL AND position.lat IS NOT NULL AND position.lng IS NOT NULL AND available_bikes + available_bike_stands <> 0
)
SELECT zone, count(*)::BIGINT AS stations, sum(bike_stands)::BIGINT AS capacity, sum(revenue)::BIGINT AS revenue,
       CASE WHEN sum(revenue) > 500000 THEN 1 ELSE 0 END::INTEGER AS priority
FROM r GROUP BY zone
