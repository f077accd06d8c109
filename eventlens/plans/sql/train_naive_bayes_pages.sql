WITH split_lines AS (
    SELECT line_no, list_transform(string_split(line, chr(9)), lambda x: replace(x, '"', '')) AS f
    FROM site_lines
), pages AS (
    SELECT line_no, f[4] AS category, CAST(f[27] AS INTEGER) AS label,
           list_transform(f[5:26], lambda x: CASE WHEN x = '?' THEN 0.0 ELSE CAST(x AS DOUBLE) END) AS xs,
           len(list_filter(f[5:26], lambda x: x = '?')) AS missing
    FROM split_lines WHERE len(f) = 27
), clipped AS (
    SELECT line_no, label, list_transform(xs, lambda x: CASE WHEN x < 0 THEN 0.0 ELSE x END) AS xs FROM pages
), classes AS (
    SELECT label, count(*) AS n_c, sum(list_sum(xs)) AS total_c FROM clipped GROUP BY label
), cells AS (
    SELECT label, unnest(range(22)) AS j, unnest(xs) AS x FROM clipped
), sums AS (
    SELECT label, j, sum(x) AS s FROM cells GROUP BY label, j
)
SELECT s.label, CAST(s.j AS INTEGER) AS position,
       (c.n_c + 1.0) / ((SELECT count(*) FROM clipped) + 2.0) AS prior,
       (s.s + 1.0) / (c.total_c + 22.0) AS prob
FROM sums s JOIN classes c USING (label)
