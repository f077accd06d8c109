WITH parsed AS (
    SELECT line_id, topic, line, string_split(line, '|||') AS f,
           TRY_CAST(regexp_replace(string_split(line, '|||')[1], '^\s+|\s+$', '', 'g') AS DOUBLE) AS num
    FROM labeled_lines
), valid AS (
    SELECT line_id, topic, num AS label,
           CASE WHEN ends_with(f[2], '----') THEN left(f[2], length(f[2]) - 4) ELSE f[2] END AS text
    FROM parsed
    WHERE len(f) >= 2 AND num IN (0.0, 1.0)
), examples AS (
    SELECT line_id, topic, label, text,
           (('0x' || left(md5('17:' || text), 8))::BIGINT % 100) < 60 AS is_train,
           list_filter(list_filter(coalesce(regexp_extract_all(lower(replace(text, chr(13), ' ')), '[\p{L}\p{N}_]+'), []), lambda t: length(t) >= 3 AND regexp_matches(t, '[a-z]')), lambda t: NOT list_contains(['all', 'are', 'can', 'and', 'the', 'https', 'http', 'co', 'in', 'this', 'what', 'so', 'we', 'me', 'just', 'was', 'you', 'that', 'an', 'of', 'is', 'it', 'my', 'to', 'our', 'very', 'got', 'from', 'don', '99u'], t)) AS terms
    FROM valid
), counts AS (
    SELECT topic, term, count(*) AS n
    FROM (SELECT topic, unnest(terms) AS term FROM examples WHERE is_train)
    GROUP BY topic, term
), distinct_posts AS (
    SELECT DISTINCT ON (post_id) * FROM posts ORDER BY post_id, received_at
), feed AS (
    SELECT term, count(*) AS n FROM (SELECT unnest(list_filter(list_filter(coalesce(regexp_extract_all(lower(replace(text, chr(13), ' ')), '[\p{L}\p{N}_]+'), []), lambda t: length(t) >= 3 AND regexp_matches(t, '[a-z]')), lambda t: NOT list_contains(['all', 'are', 'can', 'and', 'the', 'https', 'http', 'co', 'in', 'this', 'what', 'so', 'we', 'me', 'just', 'was', 'you', 'that', 'an', 'of', 'is', 'it', 'my', 'to', 'our', 'very', 'got', 'from', 'don', '99u'], t))) AS term FROM distinct_posts) GROUP BY term
), topics AS (
    SELECT topic, sum(n) AS t, (SELECT coalesce(sum(n), 0) FROM feed) AS f FROM counts GROUP BY topic
), both_sides AS (
    SELECT t.topic, w.term, t.t, t.f, coalesce(c.n, 0) AS train_n, coalesce(p.n, 0) AS feed_n
    FROM topics t
    CROSS JOIN (SELECT term FROM counts UNION SELECT term FROM feed) w
    LEFT JOIN counts c ON c.topic = t.topic AND c.term = w.term
    LEFT JOIN feed p ON p.term = w.term
)
SELECT topic, term, CASE WHEN train_n >= 4 THEN 'rare' ELSE 'missing' END AS kind,
       CAST(train_n AS BIGINT) AS train_n, CAST(feed_n AS BIGINT) AS feed_n
FROM both_sides
WHERE CASE WHEN train_n >= 4 THEN f = 0 OR feed_n * t < 4 * f ELSE f > 0 AND feed_n * t >= 4 * f END
