-- Samples, implied capacity, revenue label and priority per zone.
WITH r AS (
  SELECT coalesce((SELECT arg_min(b.zone, b.zone_rank) FROM zone_boxes b
            WHERE station_readings.position.lat BETWEEN b.lat_min AND b.lat_max AND station_readings.position.lng BETWEEN b.lng_min AND b.lng_max), 'Autre') AS quartier,
         trunc((available_bikes::DOUBLE / (available_bikes + available_bike_stands)) * 100)::INTEGER AS pct,
         trunc((((available_bikes::DOUBLE / (available_bikes + available_bike_stands)) * bike_stands) * 2) * 365)::BIGINT AS revenue
  FROM station_readings
  WHERE available_bikes IS NOT NULL AND available_bike_stands IS NOT NULL AND bike_stands IS NOT NULL AND position.lat IS NOT NULL AND position.lng IS NOT NULL AND available_bikes + available_bike_stands <> 0
),
s AS (
  SELECT quartier, count(*)::BIGINT AS stations_nb,
         sum(CASE WHEN pct > 0 THEN trunc(revenue / ((pct / 100) * 730))::BIGINT ELSE 0 END)::BIGINT AS capacite_totale,
         sum(revenue)::BIGINT AS r
  FROM r GROUP BY quartier
)
SELECT quartier, stations_nb, capacite_totale,
       CASE WHEN r >= 1000000 THEN printf('%.1f', r / 1000000) || 'M'
            WHEN r >= 1000 THEN (r // 1000)::VARCHAR || 'k'
            ELSE r::VARCHAR END AS ca_potentiel,
       CASE WHEN r > 500000 THEN 1 ELSE 0 END::INTEGER AS priorite
FROM s
