SELECT field_name,
    CASE json_type(doc, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object'
        ELSE 'number'
    END AS json_type,
    count(*) AS messages,
    min(arrived_at) AS first_seen,
    max(arrived_at) AS last_seen,
    field_name IN ('key', 'pickup_datetime') AND json_type IN ('string', 'null')
        OR field_name IN {{number_names}} AND json_type IN ('number', 'null') AS expected
FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS field_name FROM {{topic_objects}})
GROUP BY 1, 2
