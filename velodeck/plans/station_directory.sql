-- Each station's most recent name, address, capacity, position and zone.
WITH b AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT number, name, address, bike_stands, position.lat AS lat, position.lng AS lng,
               min(collected_at) OVER (PARTITION BY number) AS first_collected,
               max(collected_at) OVER (PARTITION BY number) AS last_collected,
               row_number() OVER (PARTITION BY number
                                  ORDER BY last_update DESC NULLS LAST, collected_at DESC NULLS LAST,
                                           bike_stands DESC NULLS LAST, name DESC NULLS LAST,
                                           address DESC NULLS LAST, position.lat DESC NULLS LAST,
                                           position.lng DESC NULLS LAST) AS rn
        FROM station_readings
        WHERE number IS NOT NULL)
  WHERE rn = 1
)
SELECT number, name, address, bike_stands, lat, lng, coalesce((SELECT arg_min(b.zone, b.zone_rank) FROM zone_boxes b
            WHERE b.lat BETWEEN b.lat_min AND b.lat_max AND b.lng BETWEEN b.lng_min AND b.lng_max), 'Autre') AS zone,
       first_collected, last_collected
FROM b
