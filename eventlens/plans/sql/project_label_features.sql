WITH s AS (
    SELECT line_no, list_transform(string_split(line, chr(9)), lambda x: replace(x, '"', '')) AS f FROM site_lines
)
SELECT line_no, CAST(len(f) - 5 AS INTEGER) AS n_features,
       list_transform(f[5:len(f) - 1], lambda x: CASE WHEN x = '?' THEN 0.0 ELSE TRY_CAST(x AS DOUBLE) END) AS features,
       CAST(f[len(f)] AS INTEGER) AS label
FROM s
