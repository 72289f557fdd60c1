SELECT file_name, line_no,
    CASE
        WHEN line_text = header THEN 'repeated_header'
        WHEN len(fields) < 8 THEN 'too_few_fields'
        WHEN len(fields) > 8 THEN 'too_many_fields'
        WHEN len([i FOR i IN [2, 4, 5, 6, 7, 8] IF fields[i] <> '' AND numbers[i] IS NULL]) > 0
        THEN 'bad_number'
    END AS reason,
    line_text
FROM {{bronze_fields}}
WHERE reason IS NOT NULL
