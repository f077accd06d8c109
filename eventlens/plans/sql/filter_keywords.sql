WITH p AS (
    SELECT post_id, received_at, coalesce(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+'), []) AS words FROM posts
)
SELECT t.preset, p.post_id, p.received_at
FROM p, topic_presets t
WHERE len(list_filter(t.keywords, lambda e: list_has_all(p.words, string_split(lower(e), ' ')))) > 0
