WITH pieces AS (
    SELECT file_id, topic, string_split(content, '----' || chr(10)) AS parts FROM corpus_files
), records AS (
    SELECT file_id, topic, CAST(i AS INTEGER) AS record_no, parts[i] AS text, i < len(parts) AS complete
    FROM pieces, range(1, len(parts) + 1) AS r(i)
    WHERE i < len(parts) OR parts[i] <> ''
    UNION ALL
    SELECT file_id, topic, NULL, NULL, NULL FROM corpus_files
), kw AS (
    SELECT topic, keywords FROM topic_presets WHERE mode = 'collect'
)
SELECT r.file_id, r.topic, count(r.text) AS records,
       count(*) FILTER (WHERE len(list_filter(kw.keywords, lambda e: list_has_all(coalesce(regexp_extract_all(lower(r.text), '[\p{L}\p{N}_]+'), []), string_split(lower(e), ' ')))) > 0) AS matching,
       count(*) FILTER (WHERE len(list_filter(kw.keywords, lambda e: list_has_all(coalesce(regexp_extract_all(lower(r.text), '[\p{L}\p{N}_]+'), []), string_split(lower(e), ' ')))) > 0) / nullif(count(r.text), 0) AS share
FROM records r JOIN kw USING (topic)
GROUP BY r.file_id, r.topic
