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
)
SELECT line_id, topic, label, text FROM valid
