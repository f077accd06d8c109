SELECT post_id, received_at, lang FROM posts WHERE lang IN ('en')
