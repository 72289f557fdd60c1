WITH counted AS (
    SELECT from_x AS cell_x, from_y AS cell_y, pickup_time, fare,
        pickup_time - lag(pickup_time) OVER (PARTITION BY from_x, from_y ORDER BY pickup_time)
            > INTERVAL 15 MINUTE AS after_pause
    FROM {{topic}}
    WHERE pickup_ok AND delay BETWEEN 0 AND 7200
),
numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY cell_x, cell_y ORDER BY pickup_time)
            AS spell
    FROM counted
)
SELECT cell_x, cell_y, min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup,
    count(*) AS pickups, sum(fare) AS revenue
FROM numbered
GROUP BY cell_x, cell_y, spell
HAVING pickups >= 3 AND last_pickup <= (SELECT max(pickup_time) - INTERVAL 135 MINUTE FROM counted)
