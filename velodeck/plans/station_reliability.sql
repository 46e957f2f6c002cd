-- Share of admitted samples without anomaly, age at poll time.
WITH rel AS (
  SELECT number, samples, anomalous, ((samples - anomalous) * 100 // samples)::INTEGER AS reliability_pct
  FROM (SELECT number, count(*)::BIGINT AS samples,
               count(*) FILTER (WHERE collected_at - last_update // 1000 > 1800
                                   OR (status = 'OPEN' AND available_bikes = 0)
                                   OR (available_bike_stands = bike_stands AND bike_stands > 0))::BIGINT AS anomalous
        FROM station_readings
        WHERE number IS NOT NULL AND available_bikes IS NOT NULL AND available_bike_stands IS NOT NULL AND bike_stands IS NOT NULL AND status IS NOT NULL AND last_update IS NOT NULL
        GROUP BY number)
)
SELECT * FROM rel
