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
), train AS (
    SELECT line_id, topic, label, terms FROM examples WHERE is_train
), priors AS (
    SELECT t.topic, c.label, (count(r.line_id) + 1.0) / (max(t.n) + 2.0) AS prior
    FROM (SELECT topic, count(*) AS n FROM train GROUP BY topic) t
    CROSS JOIN (SELECT 0.0 AS label UNION ALL SELECT 1.0) c
    LEFT JOIN train r ON r.topic = t.topic AND r.label = c.label
    GROUP BY t.topic, c.label
), present AS (
    SELECT DISTINCT r.line_id, r.topic, r.label, u.term
    FROM train r, unnest(r.terms) AS u(term)
), term_counts AS (
    SELECT v.topic, c.label, v.term, count(p.line_id) AS cnt
    FROM vocab v CROSS JOIN (SELECT 0.0 AS label UNION ALL SELECT 1.0) c
    LEFT JOIN present p ON p.topic = v.topic AND p.term = v.term AND p.label = c.label
    GROUP BY v.topic, c.label, v.term
), nb AS (
    SELECT tc.topic, tc.label, tc.term, pr.prior,
           (tc.cnt + 1.0) / (sum(tc.cnt) OVER (PARTITION BY tc.topic, tc.label) + s.v) AS prob
    FROM term_counts tc JOIN priors pr USING (topic, label) JOIN sizes s USING (topic)
), nb_weights AS (
    SELECT topic, term, ln(max(prob) FILTER (WHERE label = 1.0)) - ln(max(prob) FILTER (WHERE label = 0.0)) AS w
    FROM nb GROUP BY topic, term
), nb_bias AS (
    SELECT topic, ln(max(prior) FILTER (WHERE label = 1.0)) - ln(max(prior) FILTER (WHERE label = 0.0)) AS b
    FROM priors GROUP BY topic
), test_terms AS (
    SELECT DISTINCT e.line_id, e.topic, u.term
    FROM examples e, unnest(e.terms) AS u(term)
    WHERE NOT e.is_train
), test_dot AS (
    SELECT t.line_id, sum(w.w) AS dot
    FROM test_terms t JOIN nb_weights w USING (topic, term)
    GROUP BY t.line_id
), scored AS (
    SELECT e.line_id, e.topic, e.label, nb_bias.b + coalesce(d.dot, 0.0) AS logodds
    FROM examples e JOIN nb_bias USING (topic) LEFT JOIN test_dot d USING (line_id)
    WHERE NOT e.is_train
), confusion AS (
    SELECT topic, count(*) AS n,
           count(*) FILTER (WHERE label = 1.0 AND logodds > 0) AS tp,
           count(*) FILTER (WHERE label = 0.0 AND logodds > 0) AS fp,
           count(*) FILTER (WHERE label = 1.0 AND NOT logodds > 0) AS fn,
           count(*) FILTER (WHERE label = 0.0 AND NOT logodds > 0) AS tn
    FROM scored GROUP BY topic
)
SELECT topic, CASE WHEN n = 0 THEN NULL ELSE (tp + tn) / n END AS accuracy FROM confusion
