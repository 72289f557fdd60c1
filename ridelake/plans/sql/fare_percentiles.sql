SELECT ride_month, count(*) AS rides,
    quantile_cont(fare, 0.25) AS p25,
    quantile_cont(fare, 0.50) AS p50,
    quantile_cont(fare, 0.75) AS p75,
    quantile_cont(fare, 0.95) AS p95,
    quantile_cont(fare, 0.99) AS p99
FROM {{silver}}
WHERE ride_date IS NOT NULL AND fare IS NOT NULL
GROUP BY ride_month
