-- Rows with each kind of defect, per station.
SELECT number, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE available_bikes IS NULL OR available_bike_stands IS NULL OR bike_stands IS NULL
                          OR status IS NULL OR last_update IS NULL)::BIGINT AS missing,
       count(*) FILTER (WHERE position IS NULL OR position.lat IS NULL OR position.lng IS NULL)::BIGINT AS no_position,
       count(*) FILTER (WHERE available_bikes + available_bike_stands = 0)::BIGINT AS zero_docks,
       count(*) FILTER (WHERE available_bikes > bike_stands)::BIGINT AS over_capacity,
       count(*) FILTER (WHERE status = 'CLOSED')::BIGINT AS closed,
       count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('OPEN', 'CLOSED'))::BIGINT AS odd_status
FROM station_readings
WHERE number IS NOT NULL
GROUP BY number
