WITH distinct_posts AS (
    SELECT DISTINCT ON (post_id) * FROM posts ORDER BY post_id, received_at
), counts AS (
    SELECT term, count(*) AS n FROM (SELECT unnest(list_filter(list_filter(coalesce(regexp_extract_all(lower(replace(text, chr(13), ' ')), '[\p{L}\p{N}_]+'), []), lambda t: length(t) >= 3 AND regexp_matches(t, '[a-z]')), lambda t: NOT list_contains(['all', 'are', 'can', 'and', 'the', 'https', 'http', 'co', 'in', 'this', 'what', 'so', 'we', 'me', 'just', 'was', 'you', 'that', 'an', 'of', 'is', 'it', 'my', 'to', 'our', 'very', 'got', 'from', 'don', '99u'], t))) AS term FROM distinct_posts) GROUP BY term
), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank, term, n FROM counts
)
SELECT rank, term, n FROM ranked WHERE rank <= 100
