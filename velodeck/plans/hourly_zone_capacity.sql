-- Distinct stations and their capacity per hour of day and zone.
WITH h AS (
  SELECT number, bike_stands, printf('%.3f', available_bikes::DOUBLE / (available_bikes + available_bike_stands))::DOUBLE AS lf,
         strftime(make_timestamp((last_update // 1000) * 1000000), '%H') AS heure,
         make_timestamp((last_update // 1000) * 1000000)::DATE AS day,
         coalesce((SELECT arg_min(b.zone, b.zone_rank) FROM zone_boxes b
            WHERE station_readings.position.lat BETWEEN b.lat_min AND b.lat_max AND station_readings.position.lng BETWEEN b.lng_min AND b.lng_max), 'Autre') AS quartier
  FROM station_readings
  WHERE last_update IS NOT NULL AND available_bikes IS NOT NULL AND available_bike_stands IS NOT NULL AND bike_stands IS NOT NULL AND position.lat IS NOT NULL AND position.lng IS NOT NULL AND available_bikes + available_bike_stands <> 0
),
s AS (SELECT heure, quartier, number, max(bike_stands) AS cap FROM h WHERE number IS NOT NULL GROUP BY ALL)
SELECT heure AS hour, quartier AS zone, count(*)::BIGINT AS stations, sum(cap)::BIGINT AS capacity
FROM s GROUP BY heure, quartier
