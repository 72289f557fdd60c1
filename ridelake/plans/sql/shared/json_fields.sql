doc ->> 'key' AS key, numbers[1] AS fare_amount, doc ->> 'pickup_datetime' AS pickup_datetime,
numbers[2] AS pickup_longitude, numbers[3] AS pickup_latitude,
numbers[4] AS dropoff_longitude, numbers[5] AS dropoff_latitude, numbers[6] AS passenger_count
