SELECT {{ride_fields}}, 2025 AS process_year, 3 AS process_month, 20 AS process_day
FROM {{topic}}
WHERE pickup_datetime BETWEEN '2025-03-07' AND '2025-03-18'
