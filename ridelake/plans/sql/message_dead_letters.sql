SELECT partition_no, msg_offset,
    CASE
        WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc, 'key') NOT IN ('VARCHAR', 'NULL')
            OR json_type(doc, 'pickup_datetime') NOT IN ('VARCHAR', 'NULL')
            OR list_count(numbers)
                < len([name FOR name IN {{number_names}} IF json_type(doc, name) <> 'NULL'])
        THEN 'wrong_type'
        WHEN pickup_datetime IS NULL THEN 'no_time'
        WHEN pickup_time IS NULL THEN 'bad_time'
    END AS reason,
    payload
FROM {{topic}}
WHERE reason IS NOT NULL
