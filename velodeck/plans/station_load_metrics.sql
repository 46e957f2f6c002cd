-- Mean and deviation of valid load factors per station.
WITH a AS (
  SELECT number, printf('%.3f', available_bikes::DOUBLE / (available_bikes + available_bike_stands))::DOUBLE AS lf,
         status = 'OPEN' AND available_bikes >= 0 AND available_bikes <= bike_stands AS valid
  FROM station_readings
  WHERE number IS NOT NULL AND available_bikes IS NOT NULL AND available_bike_stands IS NOT NULL AND bike_stands IS NOT NULL AND status IS NOT NULL AND last_update IS NOT NULL AND available_bikes + available_bike_stands <> 0
)
SELECT number::VARCHAR AS station_id,
       printf('%.2f', avg(lf) FILTER (WHERE valid))::DOUBLE AS avg_load_factor,
       printf('%.2f', stddev_pop(lf) FILTER (WHERE valid))::DOUBLE AS std_load,
       (count(*) FILTER (WHERE valid))::VARCHAR || '/' || count(*)::VARCHAR AS samples_ratio
FROM a
GROUP BY number
HAVING count(*) FILTER (WHERE valid) > 0
