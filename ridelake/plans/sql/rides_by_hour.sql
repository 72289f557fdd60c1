SELECT pickup_time::DATE AS pickup_date, hour(pickup_time)::INT AS pickup_hour, {{measures}}
FROM {{silver}}
GROUP BY ALL
