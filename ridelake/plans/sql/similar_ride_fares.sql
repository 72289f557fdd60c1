WITH trips AS MATERIALIZED (
    SELECT row_number() OVER () AS ride, key, pickup_datetime, fare, fare_ok,
        round(pickup_longitude * 1e6) AS x1, round(pickup_latitude * 1e6) AS y1,
        round(dropoff_longitude * 1e6) AS x2, round(dropoff_latitude * 1e6) AS y2
    FROM {{silver}}
    WHERE trip_ok
),
nearest AS (
    SELECT a.ride, b.fare,
        abs(a.x1 - b.x1) + abs(a.y1 - b.y1) + abs(a.x2 - b.x2) + abs(a.y2 - b.y2) AS gap
    FROM trips AS a JOIN trips AS b ON b.x1 BETWEEN a.x1 - 50000 AND a.x1 + 50000
    WHERE a.fare IS NULL AND b.fare_ok AND gap <= 50000
    QUALIFY rank() OVER (PARTITION BY a.ride ORDER BY gap) <= 5
)
SELECT key, pickup_datetime, count(nearest.fare) AS neighbours, avg(nearest.fare) AS estimated_fare
FROM trips LEFT JOIN nearest USING (ride)
WHERE trips.fare IS NULL
GROUP BY ride, key, pickup_datetime
