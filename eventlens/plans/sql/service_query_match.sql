WITH distinct_posts AS (
    SELECT DISTINCT ON (post_id) * FROM posts ORDER BY post_id, received_at
)
SELECT t.preset,
       array_to_string(t.keywords, ' OR ') || CASE WHEN t.exclude_retweets THEN ' -filter:retweets' ELSE '' END AS query,
       p.post_id
FROM distinct_posts p, topic_presets t
WHERE t.mode = 'collect'
  AND coalesce(list_contains(t.languages, p.lang), false)
  AND (t.exclude_retweets IS NOT TRUE OR p.is_retweet IS NOT TRUE)
  AND len(list_filter(t.keywords, lambda e: list_has_all(coalesce(regexp_extract_all(lower(p.text), '[\p{L}\p{N}_]+'), []), string_split(lower(e), ' ')))) > 0
  AND CASE WHEN t.center_lat IS NULL OR t.center_lon IS NULL OR t.radius_miles IS NULL THEN true
           WHEN len(p.coordinates.coordinates) >= 2
           THEN coalesce(CASE WHEN p.coordinates.coordinates[2] = t.center_lat AND p.coordinates.coordinates[1] = t.center_lon THEN 0.0 ELSE 3963.1676 * acos(greatest(-1.0, least(1.0, sin(radians(p.coordinates.coordinates[2])) * sin(radians(t.center_lat)) + cos(radians(p.coordinates.coordinates[2])) * cos(radians(t.center_lat)) * cos(radians(t.center_lon) - radians(p.coordinates.coordinates[1]))))) END <= t.radius_miles, false)
           ELSE false END
