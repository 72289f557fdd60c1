SELECT key, count(*) AS copies, count(DISTINCT ({{ride_fields}})) AS versions,
    min(process_date) AS first_day, max(process_date) AS last_day,
    sum(fare) - max(fare) AS surplus_revenue
FROM {{silver}}
WHERE has_key
GROUP BY key
HAVING copies > 1
