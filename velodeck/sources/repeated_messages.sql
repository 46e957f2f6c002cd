-- Message values sent more than once to the same partition.
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*)::BIGINT AS copies
FROM feed_messages
WHERE value IS NOT NULL
GROUP BY "partition", value
HAVING count(*) > 1
