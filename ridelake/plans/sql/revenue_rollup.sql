SELECT grain, period, {{measures}}
FROM (
    SELECT fare, party,
        unnest(['day', 'month', 'year', 'all']) AS grain,
        unnest([ride_date::VARCHAR, ride_month, left(ride_month, 4), 'all']) AS period
    FROM {{silver}}
    WHERE ride_date IS NOT NULL
)
GROUP BY grain, period
