WITH names AS (SELECT unnest(['distance_km'] || {{number_names}}) AS name),
rides AS (
    SELECT map(['distance_km'] || {{number_names}}, [
        distance_km, fare_amount, pickup_longitude, pickup_latitude,
        dropoff_longitude, dropoff_latitude, passenger_count
    ]) AS ride
    FROM {{silver}}
    WHERE trip_ok AND fare_ok AND party_ok
)
SELECT a.name AS variable_a, b.name AS variable_b, count(ride) AS rides,
    nullif(corr(ride[a.name], ride[b.name]), 'NaN'::DOUBLE) AS correlation
FROM names AS a JOIN names AS b ON a.name < b.name LEFT JOIN rides ON true
GROUP BY ALL
