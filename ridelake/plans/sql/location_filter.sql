SELECT {{ride_fields}},
    (pickup_longitude BETWEEN -74.02 AND -73.93 AND pickup_latitude BETWEEN 40.70 AND 40.80)
        IS TRUE AS pickup_inside,
    (dropoff_longitude BETWEEN -74.02 AND -73.93 AND dropoff_latitude BETWEEN 40.70 AND 40.80)
        IS TRUE AS dropoff_inside
FROM silver_rides
WHERE pickup_inside OR dropoff_inside
