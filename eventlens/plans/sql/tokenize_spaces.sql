WITH deliveries AS (
    SELECT DISTINCT ON (post_id, received_at) * FROM posts ORDER BY post_id, received_at
)
SELECT post_id, received_at,
       list_filter(coalesce(string_split(lower(replace(text, chr(13), ' ')), ' '), []), lambda t: length(t) >= 2 AND regexp_matches(t, '[a-z]')) AS tokens
FROM deliveries
