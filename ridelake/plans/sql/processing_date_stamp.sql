SELECT partition_no, msg_offset, {{ride_fields}},
    2025 AS process_year, 3 AS process_month, 20 AS process_day
FROM {{topic}}
