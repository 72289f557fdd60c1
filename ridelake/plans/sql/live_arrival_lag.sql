SELECT date_trunc('hour', arrived_at) AS window_start,
    count(*) AS messages,
    count(*) FILTER (delay IS NULL) AS untimed,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay BETWEEN 0 AND 7200) AS on_time,
    count(*) FILTER (delay > 7200) AS late,
    avg(delay) FILTER (delay >= 0) AS avg_lag_seconds,
    max(delay) FILTER (delay >= 0) AS max_lag_seconds
FROM {{topic}}
GROUP BY window_start
