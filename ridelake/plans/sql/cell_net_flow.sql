SELECT cell_x, cell_y, pickup_hour,
    count(*) FILTER (inflow = -1) AS pickups,
    count(*) FILTER (inflow = 1) AS dropoffs,
    sum(inflow)::BIGINT AS net_inflow,
    (sum(sum(inflow)) OVER (PARTITION BY cell_x, cell_y ORDER BY pickup_hour))::BIGINT
        AS running_inflow
FROM (
    SELECT unnest([from_x, to_x]) AS cell_x, unnest([from_y, to_y]) AS cell_y,
        unnest([-1, 1]) AS inflow, hour(pickup_time)::INT AS pickup_hour
    FROM {{silver}}
    WHERE pickup_time IS NOT NULL AND trip_ok
)
GROUP BY cell_x, cell_y, pickup_hour
