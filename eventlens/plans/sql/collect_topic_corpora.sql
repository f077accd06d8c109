WITH distinct_posts AS (
    SELECT DISTINCT ON (post_id) * FROM posts ORDER BY post_id, received_at
), staged AS (
    SELECT t.preset, t.topic, t.max_posts, p.post_id, p.created_at, p."user".screen_name AS screen_name, p.text,
           coalesce(list_contains(t.languages, p.lang), false) AS s1,
           (NOT t.exclude_retweets OR p.is_retweet IS NOT TRUE) AS s2,
           len(list_filter(t.keywords, lambda e: list_has_all(coalesce(regexp_extract_all(lower(p.text), '[\p{L}\p{N}_]+'), []), string_split(lower(e), ' ')))) > 0 AS s3,
           CASE WHEN t.center_lat IS NULL OR t.center_lon IS NULL OR t.radius_miles IS NULL THEN true
                WHEN len(p.coordinates.coordinates) >= 2
                THEN coalesce(CASE WHEN p.coordinates.coordinates[2] = t.center_lat AND p.coordinates.coordinates[1] = t.center_lon THEN 0.0 ELSE 3963.1676 * acos(greatest(-1.0, least(1.0, sin(radians(p.coordinates.coordinates[2])) * sin(radians(t.center_lat)) + cos(radians(p.coordinates.coordinates[2])) * cos(radians(t.center_lat)) * cos(radians(t.center_lon) - radians(p.coordinates.coordinates[1]))))) END <= t.radius_miles, false)
                ELSE false END AS s4
    FROM distinct_posts p, topic_presets t
    WHERE t.mode = 'collect'
), ranked AS (
    SELECT topic, post_id, created_at, screen_name, text, max_posts,
           CAST(row_number() OVER (PARTITION BY topic ORDER BY created_at DESC, post_id DESC) AS INTEGER) AS rank
    FROM staged WHERE s1 AND s2 AND s3 AND s4
)
SELECT topic, post_id, created_at, screen_name, text, rank FROM ranked
WHERE max_posts IS NULL OR rank <= max_posts
