WITH split_lines AS (
    SELECT line_no, list_transform(string_split(line, chr(9)), lambda x: replace(x, '"', '')) AS f
    FROM site_lines
), pages AS (
    SELECT line_no, f[4] AS category, CAST(f[27] AS INTEGER) AS label,
           list_transform(f[5:26], lambda x: CASE WHEN x = '?' THEN 0.0 ELSE CAST(x AS DOUBLE) END) AS xs,
           len(list_filter(f[5:26], lambda x: x = '?')) AS missing
    FROM split_lines WHERE len(f) = 27
), cats AS (
    SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS idx, count(*) AS n
    FROM pages GROUP BY category
), k AS (SELECT count(*) AS k FROM cats)
SELECT p.line_no, CAST(p.label AS DOUBLE) AS label,
       list_concat(list_transform(range(k.k), lambda i: CASE WHEN i = c.idx THEN 1.0 ELSE 0.0 END), p.xs) AS features
FROM pages p JOIN cats c USING (category), k
