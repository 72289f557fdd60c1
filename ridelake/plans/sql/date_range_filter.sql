SELECT {{ride_fields}}, process_year, process_month, process_day
FROM {{silver}}
WHERE year(ride_date) = 2024
