-- Every anomaly event, age measured at 1710738000.
WITH a AS (
  SELECT number, last_update // 1000 AS t, collected_at, status, available_bikes, available_bike_stands,
         bike_stands, position
  FROM station_readings
  WHERE number IS NOT NULL AND available_bikes IS NOT NULL AND available_bike_stands IS NOT NULL AND bike_stands IS NOT NULL AND status IS NOT NULL AND last_update IS NOT NULL
),
ev AS (
  SELECT number, 'NO_UPDATE' AS event_type, 0 AS rule, t, 1710738000 - t AS age_s, collected_at, position
  FROM a WHERE 1710738000 - t > 1800
  UNION ALL
  SELECT number, 'ZERO_BIKES', 1, t, 1710738000 - t, collected_at, position
  FROM a WHERE status = 'OPEN' AND available_bikes = 0
  UNION ALL
  SELECT number, 'FULL_STANDS', 2, t, 1710738000 - t, collected_at, position
  FROM a WHERE available_bike_stands = bike_stands AND bike_stands > 0
)
SELECT number, event_type, t, age_s, collected_at FROM ev
