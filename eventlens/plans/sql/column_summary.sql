WITH split_lines AS (
    SELECT line_no, list_transform(string_split(line, chr(9)), lambda x: replace(x, '"', '')) AS f
    FROM site_lines
), pages AS (
    SELECT line_no, f[4] AS category, CAST(f[27] AS INTEGER) AS label,
           list_transform(f[5:26], lambda x: CASE WHEN x = '?' THEN 0.0 ELSE CAST(x AS DOUBLE) END) AS xs,
           len(list_filter(f[5:26], lambda x: x = '?')) AS missing
    FROM split_lines WHERE len(f) = 27
), cells AS (
    SELECT line_no, unnest(range(22)) AS j, unnest(xs) AS x FROM pages
), stats AS (
    SELECT j, avg(x) AS mean, min(x) AS mn, max(x) AS mx, var_samp(x) AS variance,
           count(*) FILTER (WHERE x <> 0) AS nonzero
    FROM cells GROUP BY j
)
SELECT 'f' || j AS feature, mean, mn AS min, mx AS max, variance, nonzero FROM stats
