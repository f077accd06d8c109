WITH deliveries AS (
    SELECT DISTINCT ON (post_id, received_at) * FROM posts ORDER BY post_id, received_at
)
SELECT post_id, received_at, list_filter(coalesce(regexp_extract_all(lower(replace(text, chr(13), ' ')), '[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]+'), []), lambda t: length(t) >= 3 AND regexp_matches(t, '[a-z]')) AS tokens
FROM deliveries
