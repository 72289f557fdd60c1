SELECT partition_no, msg_offset, key, arrived_at,
    lag(fare) OVER history AS old_fare, fare AS new_fare
FROM {{topic}}
WHERE has_key AND fare IS NOT NULL
WINDOW history AS (PARTITION BY key ORDER BY arrived_at, partition_no, msg_offset)
QUALIFY old_fare <> new_fare AND lag(arrived_at) OVER history >= arrived_at - INTERVAL 72 HOUR
