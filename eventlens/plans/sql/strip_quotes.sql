SELECT line_no, CAST(len(f) AS INTEGER) AS n_fields, f AS fields
FROM (SELECT line_no, list_transform(string_split(line, chr(9)), lambda x: replace(x, '"', '')) AS f FROM site_lines)
