WITH trips AS (
    SELECT strftime(ride_date, '%Y-Q') || quarter(ride_date) AS ride_quarter, distance_km, fare
    FROM {{silver}}
    WHERE ride_date IS NOT NULL AND trip_ok AND fare_ok
),
lines AS (
    SELECT tested.ride_quarter, count(*) AS training_rows, avg(fare) AS mean_fare,
        CASE WHEN min(distance_km) < max(distance_km) THEN regr_slope(fare, distance_km) ELSE 0 END
            AS per_km,
        mean_fare - per_km * avg(distance_km) AS base_fare
    FROM (SELECT DISTINCT ride_quarter FROM trips) AS tested
    JOIN trips ON trips.ride_quarter < tested.ride_quarter
    GROUP BY tested.ride_quarter
    HAVING training_rows >= 100
)
SELECT ride_quarter, training_rows, count(*) AS test_rows, base_fare, per_km,
    avg(abs(fare - base_fare - per_km * distance_km)) AS mae,
    sqrt(avg((fare - base_fare - per_km * distance_km) ^ 2)) AS rmse,
    avg(abs(fare - mean_fare)) AS baseline_mae
FROM trips JOIN lines USING (ride_quarter)
GROUP BY ALL
