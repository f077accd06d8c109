WITH deliveries AS (
    SELECT DISTINCT ON (post_id, received_at) * FROM posts ORDER BY post_id, received_at
)
SELECT post_id, received_at, '@' || "user".screen_name || ':' || text AS line FROM deliveries
