WITH counted AS (SELECT * FROM {{topic}} WHERE delay BETWEEN 0 AND 7200)
SELECT date_trunc('hour', pickup_time) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    {{measures}}
FROM counted
GROUP BY window_start
HAVING window_end <= (SELECT max(pickup_time) - INTERVAL 2 HOUR FROM counted)
