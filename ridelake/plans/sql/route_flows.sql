SELECT from_x, from_y, to_x, to_y, {{measures}},
    count(*) / sum(count(*)) OVER (PARTITION BY from_x, from_y) AS origin_share
FROM {{silver}}
WHERE trip_ok
GROUP BY from_x, from_y, to_x, to_y
