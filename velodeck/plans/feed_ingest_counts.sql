-- Observations per poll time, and the total.
SELECT collected_at, strftime(make_timestamp((collected_at) * 1000000), '%Y-%m-%d %H:%M:%S') AS poll_time, count(*)::BIGINT AS observations
FROM station_readings GROUP BY collected_at
UNION ALL
SELECT NULL, NULL, count(*)::BIGINT FROM station_readings
