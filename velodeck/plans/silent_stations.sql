-- Stations that never sent an update time.
SELECT number, count(*)::BIGINT AS samples
FROM station_readings
WHERE number IS NOT NULL
GROUP BY number
HAVING max(last_update) IS NULL
