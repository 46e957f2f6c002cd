-- Every anomaly event, age measured at poll time.
WITH a AS (
  SELECT number, last_update // 1000 AS t, collected_at, status, available_bikes, available_bike_stands, bike_stands
  FROM station_readings
  WHERE number IS NOT NULL AND available_bikes IS NOT NULL AND available_bike_stands IS NOT NULL
    AND bike_stands IS NOT NULL AND status IS NOT NULL AND last_update IS NOT NULL
)
SELECT number, 'NO_UPDATE' AS event_type, t, collected_at, collected_at - t AS age_s FROM a WHERE collected_at - t > 1800
UNION ALL
SELECT number, 'ZERO_BIKES', t, collected_at, collected_at - t FROM a WHERE status = 'OPEN' AND available_bikes = 0
UNION ALL
SELECT number, 'FULL_STANDS', t, collected_at, collected_at - t FROM a
WHERE available_bike_stands = bike_stands AND bike_stands > 0
