SELECT post_id, received_at, created_at FROM posts
WHERE created_at >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
