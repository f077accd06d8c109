WITH c AS (
    SELECT center_lat AS clat, center_lon AS clon, radius_miles AS lim FROM topic_presets WHERE preset = 'sale_local_monitor'
), p AS (
    SELECT post_id, received_at, coordinates.coordinates[2] AS lat, coordinates.coordinates[1] AS lon FROM posts WHERE len(coordinates.coordinates) >= 2
), d AS (
    SELECT post_id, received_at, ceil(CASE WHEN lat = clat AND lon = clon THEN 0.0 ELSE 3963.1676 * acos(greatest(-1.0, least(1.0, sin(radians(lat)) * sin(radians(clat)) + cos(radians(lat)) * cos(radians(clat)) * cos(radians(clon) - radians(lon))))) END) AS m, lim FROM p, c
)
SELECT post_id, received_at, CAST(m AS BIGINT) AS miles_ceil FROM d WHERE m < lim
