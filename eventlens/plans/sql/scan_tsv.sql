WITH split_lines AS (
    SELECT line_no, list_transform(string_split(line, chr(9)), lambda x: replace(x, '"', '')) AS f
    FROM site_lines
), pages AS (
    SELECT line_no, f[4] AS category, CAST(f[27] AS INTEGER) AS label,
           list_transform(f[5:26], lambda x: CASE WHEN x = '?' THEN 0.0 ELSE CAST(x AS DOUBLE) END) AS xs,
           len(list_filter(f[5:26], lambda x: x = '?')) AS missing
    FROM split_lines WHERE len(f) = 27
)
SELECT p.line_no, s.f[1] AS url, CAST(s.f[2] AS BIGINT) AS page_id, p.category,
       p.xs[1] AS f0, p.xs[2] AS f1, p.xs[3] AS f2, p.xs[4] AS f3, p.xs[5] AS f4, p.xs[6] AS f5, p.xs[7] AS f6, p.xs[8] AS f7, p.xs[9] AS f8, p.xs[10] AS f9, p.xs[11] AS f10, p.xs[12] AS f11, p.xs[13] AS f12, p.xs[14] AS f13, p.xs[15] AS f14, p.xs[16] AS f15, p.xs[17] AS f16, p.xs[18] AS f17, p.xs[19] AS f18, p.xs[20] AS f19, p.xs[21] AS f20, p.xs[22] AS f21,
       p.label
FROM pages p JOIN split_lines s USING (line_no)
