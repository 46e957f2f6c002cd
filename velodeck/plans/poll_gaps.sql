-- Gaps of more than 120 s between consecutive poll times.
WITH p AS (SELECT DISTINCT collected_at AS c FROM station_readings WHERE collected_at IS NOT NULL),
l AS (SELECT lag(c) OVER (ORDER BY c) AS a, c AS b FROM p)
SELECT make_timestamp(a * 1000000) AS gap_start, make_timestamp(b * 1000000) AS gap_end, (b - a)::BIGINT AS gap_s
FROM l WHERE b - a > 120
