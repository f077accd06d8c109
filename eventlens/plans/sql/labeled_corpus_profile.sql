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
), flags AS (
    SELECT p.line_id, p.topic, p.line, p.f,
           contains(p.line, '|||') AS has_sep,
           contains(p.line, '|||') AND len(p.f) >= 2 AND coalesce(p.num IN (0.0, 1.0), false) AS ok
    FROM parsed p
)
SELECT f.topic, count(*) AS lines,
       count(*) FILTER (WHERE NOT has_sep) AS no_separator,
       count(*) FILTER (WHERE has_sep AND NOT ok) AS bad_label,
       count(*) FILTER (WHERE ok) AS valid,
       count(*) FILTER (WHERE ok AND len(f) >= 3) AS extra_separator,
       count(*) FILTER (WHERE ok AND NOT ends_with(f[2], '----')) AS no_terminator,
       count(*) FILTER (WHERE ok AND e.text = '') AS empty_text,
       count(*) FILTER (WHERE ok) - count(DISTINCT line) FILTER (WHERE ok) AS repeated,
       count(*) FILTER (WHERE ok AND e.label = 1.0) AS positives,
       count(*) FILTER (WHERE ok AND e.is_train) AS train_rows,
       count(*) FILTER (WHERE ok AND NOT e.is_train) AS test_rows
FROM flags f LEFT JOIN examples e USING (line_id)
GROUP BY f.topic
