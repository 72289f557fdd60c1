SELECT {{ride_fields}}, process_year, process_month, process_day
FROM silver_rides
WHERE pickup_datetime BETWEEN '2024-01-01' AND '2024-12-31'
