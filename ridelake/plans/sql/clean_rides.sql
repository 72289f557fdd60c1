SELECT key, pickup_time, fare_amount::VARCHAR::DECIMAL(18, 2) AS fare_amount,
    pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
    passenger_count::INT AS passenger_count, process_date
FROM {{clean}}
