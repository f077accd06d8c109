WITH deliveries AS (
    SELECT DISTINCT ON (post_id, received_at) * FROM posts ORDER BY post_id, received_at
)
SELECT post_id, received_at, coalesce(regexp_extract_all(lower(replace(text, chr(13), ' ')), '[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]+'), []) AS tokens FROM deliveries
