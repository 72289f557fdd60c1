WITH rides AS (
    SELECT *, isodow(pickup_time) AS iso_weekday, hour(pickup_time) AS pickup_hour FROM {{silver}}
),
hours AS (SELECT iso_weekday, pickup_hour, {{measures}} FROM rides GROUP BY ALL),
dates AS (SELECT iso_weekday, count(DISTINCT ride_date) AS dates FROM rides GROUP BY ALL),
whole_week AS (
    SELECT (1 + n // 24)::INT AS iso_weekday, (n % 24)::INT AS pickup_hour FROM range(168) AS r(n)
)
SELECT whole_week.*, coalesce(total_rides, 0) AS total_rides, total_revenue, avg_ticket,
    avg_passenger, coalesce(total_rides, 0) / dates.dates AS rides_per_day
FROM whole_week LEFT JOIN hours USING (iso_weekday, pickup_hour) LEFT JOIN dates USING (iso_weekday)
