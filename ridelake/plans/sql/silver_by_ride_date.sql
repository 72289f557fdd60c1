SELECT ride_date, {{ride_fields}}, process_year, process_month, process_day
FROM {{silver}}
WHERE ride_date BETWEEN DATE '2024-12-23' AND DATE '2025-01-05'
