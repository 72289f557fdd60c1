SELECT lag(pickup_time) OVER (ORDER BY pickup_time) AS gap_start, pickup_time AS gap_end,
    date_diff('second', gap_start, gap_end) AS gap_seconds
FROM (SELECT DISTINCT pickup_time FROM {{silver}} WHERE pickup_time IS NOT NULL)
QUALIFY gap_seconds > 7200
