(
    SELECT *,
        list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
        ) AS fields,
        list_transform(fields, {{readable_number}}) AS numbers
    FROM (
        SELECT *,
            min(line_no) OVER (PARTITION BY file_name) AS header_no,
            arg_min(line_text, line_no) OVER (PARTITION BY file_name) AS header
        FROM bronze_lines
    )
    WHERE line_no > header_no AND trim(line_text, ' ') <> ''
)
