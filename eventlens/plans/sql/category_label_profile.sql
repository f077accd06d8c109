WITH split_lines AS (
    SELECT line_no, list_transform(string_split(line, chr(9)), lambda x: replace(x, '"', '')) AS f
    FROM site_lines
), pages AS (
    SELECT line_no, f[4] AS category, CAST(f[27] AS INTEGER) AS label,
           list_transform(f[5:26], lambda x: CASE WHEN x = '?' THEN 0.0 ELSE CAST(x AS DOUBLE) END) AS xs,
           len(list_filter(f[5:26], lambda x: x = '?')) AS missing
    FROM split_lines WHERE len(f) = 27
)
SELECT category, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 1) / count(*) AS share
FROM pages GROUP BY category
