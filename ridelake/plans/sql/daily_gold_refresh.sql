SELECT ride_date, {{measures}}, max(process_date) >= DATE '2025-03-05' AS refreshed
FROM {{silver}}
WHERE ride_date IS NOT NULL
GROUP BY ride_date
