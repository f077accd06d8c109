WITH deliveries AS (
    SELECT DISTINCT ON (post_id, received_at) * FROM posts ORDER BY post_id, received_at
)
SELECT post_id, received_at, lower(replace(text, chr(13), ' ')) AS norm FROM deliveries
