-- Per zone, one current row per station: counts, capacity, load, free docks.
WITH latest AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (
          PARTITION BY number
          ORDER BY last_update DESC NULLS LAST, collected_at DESC NULLS LAST,
                   available_bikes DESC NULLS LAST, available_bike_stands DESC NULLS LAST,
                   bike_stands DESC NULLS LAST, status DESC NULLS LAST, position.lat DESC NULLS LAST, position.lng DESC NULLS LAST) AS rn
        FROM station_readings
        WHERE number IS NOT NULL AND last_update IS NOT NULL)
  WHERE rn = 1
),
z AS (SELECT *, coalesce((SELECT arg_min(b.zone, b.zone_rank) FROM zone_boxes b
            WHERE latest.position.lat BETWEEN b.lat_min AND b.lat_max AND latest.position.lng BETWEEN b.lng_min AND b.lng_max), 'Autre') AS zone FROM latest),
a AS (
  SELECT zone,
         count(*)::BIGINT AS stations,
         count(*) FILTER (WHERE available_bikes = 0)::BIGINT AS empty_stations,
         sum(bike_stands)::BIGINT AS capacity,
         avg(CASE WHEN available_bikes + available_bike_stands > 0 THEN available_bikes::DOUBLE / (available_bikes + available_bike_stands) END) AS avg_load,
         avg(available_bike_stands) AS avg_free,
         count(status)::BIGINT AS with_status
  FROM z GROUP BY zone
)
SELECT zone, stations, empty_stations, capacity, avg_load, avg_free,
       coalesce(avg_load > 0.85 AND avg_free < 15, false) AS saturated, with_status
FROM a
