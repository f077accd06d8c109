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
), vocab AS (
    SELECT topic, term, n, CAST(row_number() OVER (PARTITION BY topic ORDER BY term) - 1 AS INTEGER) AS idx
    FROM counts WHERE n >= 4
), sizes AS (
    SELECT topic, count(*) AS v FROM vocab GROUP BY topic
), present AS (
    SELECT DISTINCT e.line_id, v.idx
    FROM examples e, unnest(e.terms) AS u(term), vocab v
    WHERE v.topic = e.topic AND v.term = u.term
), lists AS (
    SELECT e.line_id, e.topic, e.is_train, e.label, CAST(coalesce(s.v, 0) AS INTEGER) AS size,
           coalesce(list_sort(list(p.idx) FILTER (WHERE p.idx IS NOT NULL)), []) AS indices
    FROM examples e LEFT JOIN sizes s USING (topic) LEFT JOIN present p USING (line_id)
    GROUP BY e.line_id, e.topic, e.is_train, e.label, s.v
)
SELECT line_id, topic, size, indices FROM lists
