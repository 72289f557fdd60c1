SELECT process_date, left(pickup_datetime, 7) AS ride_month, {{measures}}
FROM {{bronze}}
JOIN (
    VALUES (DATE '2025-03-20', '2023-01-01', '2024-07-01'),
        (DATE '2025-03-21', '2024-01-01', '2025-01-01')
) AS runs(process_date, low, high) ON pickup_datetime BETWEEN low AND high
GROUP BY 1, 2
