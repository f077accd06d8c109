SELECT p.post_id, p.received_at, p.coordinates.coordinates[2] AS lat, p.coordinates.coordinates[1] AS lon
FROM posts p, (SELECT box FROM topic_presets WHERE preset = 'sale_box_monitor') b
WHERE len(p.coordinates.coordinates) >= 2
  AND p.coordinates.coordinates[1] BETWEEN b.box[1] AND b.box[3]
  AND p.coordinates.coordinates[2] BETWEEN b.box[2] AND b.box[4]
