-- Zone of every distinct station position.
WITH p AS (
  SELECT DISTINCT number, position.lat AS lat, position.lng AS lng FROM station_readings WHERE number IS NOT NULL
)
SELECT number, lat, lng, coalesce((SELECT arg_min(b.zone, b.zone_rank) FROM zone_boxes b
            WHERE p.lat BETWEEN b.lat_min AND b.lat_max AND p.lng BETWEEN b.lng_min AND b.lng_max), 'Autre') AS zone FROM p
