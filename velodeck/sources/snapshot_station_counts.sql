-- Usability, elements, distinct stations and repeats per poll response.
WITH e AS (
  SELECT snapshot_id, collected_at, generate_subscripts(arr, 1) - 1 AS element_index, unnest(arr) AS j
  FROM (SELECT snapshot_id, collected_at, json_extract(p, '$[*]') AS arr
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS p FROM feed_snapshots)
        WHERE json_type(p) = 'ARRAY')
),
n AS (
  SELECT snapshot_id,
         count(DISTINCT CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.number') IN ('BIGINT', 'UBIGINT')
                             THEN try_cast(json_extract_string(j, '$.number') AS INTEGER) END) AS stations
  FROM e GROUP BY snapshot_id
),
s AS (
  SELECT snapshot_id, collected_at,
         coalesce(json_type(p) = 'ARRAY', false) AS usable,
         CASE WHEN json_type(p) = 'ARRAY' THEN json_array_length(p) END AS elements
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS p FROM feed_snapshots)
)
SELECT s.snapshot_id, s.collected_at, s.usable, s.elements::INTEGER AS elements,
       CASE WHEN s.usable THEN coalesce(n.stations, 0) END::INTEGER AS stations,
       CASE WHEN s.usable THEN s.elements - coalesce(n.stations, 0) END::INTEGER AS repeated
FROM s LEFT JOIN n ON s.snapshot_id = n.snapshot_id
