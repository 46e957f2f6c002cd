-- Polls, distinct readings, bike range and empty polls per station and day.
SELECT number, make_timestamp(collected_at * 1000000)::DATE AS day, count(*)::BIGINT AS polls,
       count(DISTINCT last_update)::BIGINT AS readings, min(available_bikes) AS min_bikes,
       max(available_bikes) AS max_bikes, count(*) FILTER (WHERE available_bikes = 0)::BIGINT AS empty_polls
FROM station_readings
WHERE number IS NOT NULL
GROUP BY ALL
