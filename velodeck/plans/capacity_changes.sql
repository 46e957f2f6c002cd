-- Stations whose dock count changed, with when each count was seen.
WITH c AS (
  SELECT number, bike_stands, min(last_update) AS f, max(last_update) AS l, count(*)::BIGINT AS rows
  FROM station_readings
  WHERE number IS NOT NULL AND bike_stands IS NOT NULL
  GROUP BY number, bike_stands
)
SELECT number, bike_stands, make_timestamp(f * 1000) AS first_seen, make_timestamp(l * 1000) AS last_seen, rows
FROM c
WHERE number IN (SELECT number FROM c GROUP BY number HAVING count(*) > 1)
