WITH rides AS MATERIALIZED (
    SELECT row_number() OVER () AS ride, key, pickup_time,
        radians(pickup_longitude) AS x1, radians(pickup_latitude) AS y1,
        radians(dropoff_longitude) AS x2, radians(dropoff_latitude) AS y2
    FROM {{silver}}
    WHERE has_key AND pickup_time IS NOT NULL AND trip_ok
),
sharers AS (
    SELECT a.ride
    FROM rides AS a
    JOIN rides AS b ON b.pickup_time
        BETWEEN a.pickup_time - INTERVAL 10 MINUTE AND a.pickup_time + INTERVAL 10 MINUTE
    WHERE a.key <> b.key
        AND 2 * 6371 * asin(sqrt(
            sin((a.y1 - b.y1) / 2) ^ 2 + cos(a.y1) * cos(b.y1) * sin((a.x1 - b.x1) / 2) ^ 2
        )) <= 0.5
        AND 2 * 6371 * asin(sqrt(
            sin((a.y2 - b.y2) / 2) ^ 2 + cos(a.y2) * cos(b.y2) * sin((a.x2 - b.x2) / 2) ^ 2
        )) <= 1
)
SELECT pickup_time::DATE AS pickup_date, count(*) AS rides,
    count(*) FILTER (ride IN (SELECT ride FROM sharers)) AS shareable_rides
FROM rides
GROUP BY pickup_date
