-- One observation per well-typed station of each usable poll response.
WITH e AS (
  SELECT snapshot_id, collected_at, generate_subscripts(arr, 1) - 1 AS element_index, unnest(arr) AS j
  FROM (SELECT snapshot_id, collected_at, json_extract(p, '$[*]') AS arr
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS p FROM feed_snapshots)
        WHERE json_type(p) = 'ARRAY')
)
SELECT snapshot_id, element_index::INTEGER AS element_index,
       json_extract_string(j, '$.number')::INTEGER AS number,
       json_extract_string(j, '$.contract_name') AS contract_name,
       json_extract_string(j, '$.name') AS name,
       json_extract_string(j, '$.address') AS address,
       json_extract_string(j, '$.banking')::BOOLEAN AS banking,
       json_extract_string(j, '$.bonus')::BOOLEAN AS bonus,
       json_extract_string(j, '$.bike_stands')::INTEGER AS bike_stands,
       json_extract_string(j, '$.available_bike_stands')::INTEGER AS available_bike_stands,
       json_extract_string(j, '$.available_bikes')::INTEGER AS available_bikes,
       json_extract_string(j, '$.status') AS status,
       json_extract_string(j, '$.last_update')::BIGINT AS last_update,
       CASE WHEN json_type(j, '$.position') = 'OBJECT' THEN {'lat': json_extract_string(j, '$.position.lat')::DOUBLE, 'lng': json_extract_string(j, '$.position.lng')::DOUBLE} END AS position,
       collected_at
FROM e
WHERE json_type(j) = 'OBJECT'
  AND (coalesce(json_type(j, '$.number'), 'NULL') = 'NULL' OR (json_type(j, '$.number') IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract_string(j, '$.number') AS INTEGER) IS NOT NULL))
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
