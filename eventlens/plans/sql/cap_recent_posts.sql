WITH d AS (
    SELECT DISTINCT post_id, created_at FROM posts
), r AS (
    SELECT post_id, created_at, CAST(row_number() OVER (ORDER BY created_at DESC, post_id DESC) AS INTEGER) AS rank FROM d
)
SELECT post_id, created_at, rank FROM r WHERE rank <= 200
