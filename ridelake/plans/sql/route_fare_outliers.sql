SELECT key, fare_amount, from_x, from_y, to_x, to_y,
    count(*) OVER route AS route_rides, quantile_disc(fare, 0.5) OVER route AS median_fare
FROM {{silver}}
WHERE trip_ok AND fare IS NOT NULL
WINDOW route AS (PARTITION BY from_x, from_y, to_x, to_y)
QUALIFY route_rides >= 3 AND (fare > 2 * median_fare OR fare < median_fare / 2)
