-- Rows carrying their station's greatest update time.
WITH cur AS (
  SELECT r.*
  FROM station_readings r
  JOIN (SELECT number, max(last_update) AS m
        FROM station_readings
        WHERE number IS NOT NULL AND last_update IS NOT NULL
        GROUP BY number) c
    ON r.number = c.number AND r.last_update = c.m
)
SELECT number, contract_name, name, address, banking, bonus, bike_stands, available_bike_stands,
       available_bikes, status, last_update, position, collected_at
FROM cur
