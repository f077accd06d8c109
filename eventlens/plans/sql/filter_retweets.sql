SELECT post_id, received_at FROM posts WHERE is_retweet IS NOT TRUE
