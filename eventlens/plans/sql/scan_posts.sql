SELECT post_id, created_at, received_at, "user".user_id AS user_id, "user".screen_name AS screen_name,
       text, lang, is_retweet,
       CASE WHEN len(coordinates.coordinates) >= 2 THEN coordinates.coordinates[2] END AS lat,
       CASE WHEN len(coordinates.coordinates) >= 2 THEN coordinates.coordinates[1] END AS lon
FROM posts
