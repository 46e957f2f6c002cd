-- One row per distinct reading with first and last poll and poll count.
SELECT number, contract_name, name, address, banking, bonus, bike_stands, available_bike_stands,
       available_bikes, status, last_update, position,
       min(collected_at) AS first_collected, max(collected_at) AS last_collected, count(*)::BIGINT AS polls
FROM station_readings
GROUP BY ALL
