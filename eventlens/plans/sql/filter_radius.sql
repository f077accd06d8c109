WITH c AS (
    SELECT preset, center_lat AS clat, center_lon AS clon, radius_miles AS r FROM topic_presets
    WHERE mode = 'collect' AND center_lat IS NOT NULL AND center_lon IS NOT NULL AND radius_miles IS NOT NULL
), p AS (
    SELECT post_id, received_at, coordinates.coordinates[2] AS lat, coordinates.coordinates[1] AS lon FROM posts WHERE len(coordinates.coordinates) >= 2
), d AS (
    SELECT c.preset, p.post_id, p.received_at, CASE WHEN lat = clat AND lon = clon THEN 0.0 ELSE 3963.1676 * acos(greatest(-1.0, least(1.0, sin(radians(lat)) * sin(radians(clat)) + cos(radians(lat)) * cos(radians(clat)) * cos(radians(clon) - radians(lon))))) END AS miles, r FROM p, c
)
SELECT preset, post_id, received_at, miles FROM d WHERE miles <= r
