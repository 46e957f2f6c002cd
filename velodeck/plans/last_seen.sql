-- Greatest update time and row count per station.
SELECT number, max(last_update) AS max_last_update,
       make_timestamp(max(last_update) * 1000) AS last_seen,
       count(*)::BIGINT AS rows
FROM station_readings
WHERE number IS NOT NULL
GROUP BY number
