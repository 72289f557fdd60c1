WITH fares AS (
    SELECT date_trunc('month', ride_date) AS month, fare
    FROM {{silver}}
    WHERE ride_date IS NOT NULL AND fare IS NOT NULL
),
shares AS (
    SELECT month,
        count(*) FILTER (own) OVER whole AS rides,
        count(*) FILTER (NOT own) OVER whole AS previous_rides,
        count(*) FILTER (own) OVER so_far / nullif(rides, 0)
            - count(*) FILTER (NOT own) OVER so_far / nullif(previous_rides, 0) AS difference
    FROM (
        SELECT month, fare, true AS own FROM fares
        UNION ALL
        SELECT month + INTERVAL 1 MONTH, fare, false FROM fares
    )
    WINDOW whole AS (PARTITION BY month), so_far AS (PARTITION BY month ORDER BY fare)
)
SELECT strftime(month, '%Y-%m') AS ride_month, rides, previous_rides, max(abs(difference)) AS drift
FROM shares
WHERE rides > 0
GROUP BY ALL
