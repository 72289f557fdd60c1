SELECT ride_date,
    count(*) FILTER (ride_date BETWEEN DATE '2025-03-10' AND DATE '2025-03-12') AS rides_before,
    count(*) AS rides_after,
    sum(fare) AS total_revenue
FROM {{topic}}
WHERE ride_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
GROUP BY ride_date
