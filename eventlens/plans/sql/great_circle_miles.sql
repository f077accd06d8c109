WITH distinct_posts AS (
    SELECT DISTINCT ON (post_id) * FROM posts ORDER BY post_id, received_at
), c AS (
    SELECT preset, center_lat AS clat, center_lon AS clon FROM topic_presets
    WHERE center_lat IS NOT NULL AND center_lon IS NOT NULL
), p AS (
    SELECT post_id, coordinates.coordinates[2] AS lat, coordinates.coordinates[1] AS lon FROM distinct_posts WHERE len(coordinates.coordinates) >= 2
)
SELECT p.post_id, c.preset, CASE WHEN lat = clat AND lon = clon THEN 0.0 ELSE 3963.1676 * acos(greatest(-1.0, least(1.0, sin(radians(lat)) * sin(radians(clat)) + cos(radians(lat)) * cos(radians(clat)) * cos(radians(clon) - radians(lon))))) END AS miles FROM p, c
