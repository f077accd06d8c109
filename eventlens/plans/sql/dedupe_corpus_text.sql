WITH pieces AS (
    SELECT file_id, topic, string_split(content, '----' || chr(10)) AS parts FROM corpus_files
), records AS (
    SELECT file_id, topic, CAST(i AS INTEGER) AS record_no, parts[i] AS text, i < len(parts) AS complete
    FROM pieces, range(1, len(parts) + 1) AS r(i)
    WHERE i < len(parts) OR parts[i] <> ''
)
SELECT topic, text, count(*) AS copies,
       arg_min(file_id, (file_id, record_no)) AS first_file_id,
       arg_min(record_no, (file_id, record_no)) AS first_record_no
FROM records GROUP BY topic, text
