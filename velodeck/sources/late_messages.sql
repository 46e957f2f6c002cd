-- Accepted messages appended more than 300 s after their poll.
WITH m AS (
  SELECT "partition", "offset", "timestamp", value, try(decode(value)) AS txt FROM feed_messages
),
l AS (
  SELECT *, CASE WHEN json_valid(t) THEN t END AS j
  FROM (SELECT *, regexp_replace(txt, '^[\s\x0b]+|[\s\x0b]+$', '', 'g') AS t FROM m)
),
c AS (
  SELECT *,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN txt IS NULL THEN 'not_utf8'
              WHEN j IS NULL THEN 'malformed'
              WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
              WHEN NOT ((coalesce(json_type(j, '$.number'), 'NULL') = 'NULL' OR (json_type(j, '$.number') IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract_string(j, '$.number') AS INTEGER) IS NOT NULL))
         AND (coalesce(json_type(j, '$.contract_name'), 'NULL') = 'NULL' OR json_type(j, '$.contract_name') = 'VARCHAR')
         AND (coalesce(json_type(j, '$.name'), 'NULL') = 'NULL' OR json_type(j, '$.name') = 'VARCHAR')
         AND (coalesce(json_type(j, '$.address'), 'NULL') = 'NULL' OR json_type(j, '$.address') = 'VARCHAR')
         AND (coalesce(json_type(j, '$.banking'), 'NULL') = 'NULL' OR json_type(j, '$.banking') = 'BOOLEAN')
         AND (coalesce(json_type(j, '$.bonus'), 'NULL') = 'NULL' OR json_type(j, '$.bonus') = 'BOOLEAN')
         AND (coalesce(json_type(j, '$.bike_stands'), 'NULL') = 'NULL' OR (json_type(j, '$.bike_stands') IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract_string(j, '$.bike_stands') AS INTEGER) IS NOT NULL))
         AND (coalesce(json_type(j, '$.available_bike_stands'), 'NULL') = 'NULL' OR (json_type(j, '$.available_bike_stands') IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract_string(j, '$.available_bike_stands') AS INTEGER) IS NOT NULL))
         AND (coalesce(json_type(j, '$.available_bikes'), 'NULL') = 'NULL' OR (json_type(j, '$.available_bikes') IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract_string(j, '$.available_bikes') AS INTEGER) IS NOT NULL))
         AND (coalesce(json_type(j, '$.status'), 'NULL') = 'NULL' OR json_type(j, '$.status') = 'VARCHAR')
         AND (coalesce(json_type(j, '$.last_update'), 'NULL') = 'NULL' OR (json_type(j, '$.last_update') IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract_string(j, '$.last_update') AS BIGINT) IS NOT NULL))
         AND (coalesce(json_type(j, '$.position'), 'NULL') = 'NULL' OR (json_type(j, '$.position') = 'OBJECT' AND (coalesce(json_type(j, '$.position.lat'), 'NULL') = 'NULL' OR json_type(j, '$.position.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AND (coalesce(json_type(j, '$.position.lng'), 'NULL') = 'NULL' OR json_type(j, '$.position.lng') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))))
         AND (coalesce(json_type(j, '$.collected_at'), 'NULL') = 'NULL' OR (json_type(j, '$.collected_at') IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract_string(j, '$.collected_at') AS BIGINT) IS NOT NULL))) THEN 'bad_type' END AS reason
  FROM l
),
d AS (
  SELECT "partition", "offset", json_extract_string(j, '$.collected_at')::BIGINT AS collected_at,
         epoch_us("timestamp") // 1000 AS ts_ms
  FROM c WHERE reason IS NULL
)
SELECT "partition", "offset", collected_at, ts_ms - collected_at * 1000 AS delay_ms
FROM d WHERE collected_at IS NOT NULL AND ts_ms - collected_at * 1000 > 300000
